SELECT row_id, target AS lap_time_ms FROM {{lap_sequences}} WHERE data_split = 'test'
