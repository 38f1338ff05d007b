"""Structured Streaming versions of the incremental jobs.

Both jobs read a folder (or one file) of Parquet as a file stream, keep their
progress in a checkpoint folder, and write every micro-batch idempotently
under its batch id, so a stop and restart neither loses nor repeats input.
"""
