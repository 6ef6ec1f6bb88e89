"""Circuit weather pipelines: raw API responses, typed readings, and reports on forecasts and wet laps."""
