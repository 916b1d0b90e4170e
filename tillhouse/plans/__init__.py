"""Batch jobs that load till files into the normalised store, and the store into the star schema."""
