"""Cross-validated MLlib gradient-boosted trees that forecast next month's borrowing."""
