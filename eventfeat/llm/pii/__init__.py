"""Sanitise PII and the terms that statistically disclose it, using only Spark SQL."""
