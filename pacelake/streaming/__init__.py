"""Structured Streaming jobs.

Each job reads a message log and stores its outputs and checkpoint under a single ``root``. When
restarted with the same root, it resumes from the checkpoint. Results are independent of micro-batch
boundaries and ordering. Without a trigger interval, a job stops after processing all available
messages; with an interval such as ``"10 seconds"``, it keeps polling.
"""
