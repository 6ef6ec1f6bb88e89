SELECT * FROM {{lap_stats_of: {{lake_laps}}}}
