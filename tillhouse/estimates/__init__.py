"""Approximate queries over compact sketches that can be stored and merged, with known error bounds."""
