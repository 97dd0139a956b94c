"""Score documents with a hidden Markov language model trained on the corpus."""
