"""Shared utilities for corpus operators: text expressions, Arrow batches, staging and joins."""
