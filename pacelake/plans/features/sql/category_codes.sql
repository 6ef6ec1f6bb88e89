SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code
FROM {{names_in: SELECT * FROM training_laps WHERE data_split = 'train'}}
GROUP BY feature, category
