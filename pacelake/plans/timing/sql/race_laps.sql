SELECT * FROM {{lap_table_upsert}} JOIN {{race_sessions}} USING (session_key)
