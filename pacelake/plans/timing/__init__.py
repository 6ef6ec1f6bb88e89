"""Timing pipelines: the lap event feed, the lap table, and race, tyre and pace analytics."""
