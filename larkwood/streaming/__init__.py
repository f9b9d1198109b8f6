"""Structured Streaming jobs that update output tables with exactly-once semantics across restarts.

Each job owns one output directory, which contains its tables and its checkpoint. Restarting the
job with the same directory resumes from that checkpoint.
"""
