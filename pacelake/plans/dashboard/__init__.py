"""The serving table behind the race dashboard."""
