SELECT origin, feature, category, count(*) AS occurrences
FROM (
    SELECT 'test' AS origin, * FROM {{names_in: SELECT * FROM training_laps WHERE data_split = 'test'}}
    UNION ALL
    SELECT 'stream', * FROM {{names_in: {{lap_messages_parse}}}})
ANTI JOIN {{category_codes}} USING (feature, category)
GROUP BY ALL
