"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search."""
