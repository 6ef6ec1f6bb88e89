"""Spark MLlib models for lap time prediction, post classification and race forecasting."""
