"""Structured Streaming jobs that incrementally update tables as listings and estimates arrive.

Each job processes all available data and returns its table. Calling it again with the same
``work_dir`` resumes from the checkpoint; without one it starts a new run in the warehouse.
"""
