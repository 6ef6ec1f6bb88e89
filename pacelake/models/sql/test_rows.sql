SELECT row_id, lap_time_ms FROM training_laps WHERE data_split = 'test'
