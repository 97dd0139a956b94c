"""Byte-pair encoding (BPE) and decoding of documents with an existing vocabulary."""
