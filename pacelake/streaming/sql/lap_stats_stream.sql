SELECT * FROM {{lap_stats}}
