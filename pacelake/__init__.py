"""Spark jobs for motor-racing data: lap timing, lap time models, fan posts and weather."""

__version__ = "0.1.0"
