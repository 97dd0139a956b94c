"""Substring deduplication of long passages using a compacted word-level de Bruijn graph."""
