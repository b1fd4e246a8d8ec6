"""Structured Streaming versions of the intake jobs.

Each job reads its table as an append-only stream, checkpoints its progress
in the session's shared checkpoint folder and writes exactly-once sinks, so a
stopped job restarted on the same folders resumes without loss or duplicates.
"""
