SELECT DISTINCT circuit, altitude FROM {{training_rows}} WHERE data_split = 'train'
