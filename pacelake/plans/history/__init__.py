"""Backfill past sessions from the schedule into CSV files in a lake, then load lap statistics into a serving table."""
