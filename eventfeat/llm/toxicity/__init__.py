"""Multi-label toxicity classification with a classifier chain."""
