"""Input profiling and validation jobs. Each returns the data for a chart or metric."""
