"""Structured Streaming jobs that incrementally update persisted tables.

Each job processes the input files that have arrived since its last run with the same `work_dir`,
then returns the persisted table. No watermark is set, because events can arrive months late and
must still be counted. Results are independent of arrival order, batch boundaries and restarts.
"""
