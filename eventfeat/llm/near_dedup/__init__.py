"""Near-duplicate detection using SimHash fingerprints and BK-tree search."""
