"""Prepare text and embeddings as training data for language models.

The warehouse does not depend on this package. Unless an operator documents otherwise, words are
delimited by ASCII whitespace, and null text is treated as an empty string.
"""
