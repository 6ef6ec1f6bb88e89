WITH train AS (SELECT * FROM training_laps WHERE data_split = 'train'),
errors AS (
    SELECT circuit, coalesce(mean, (SELECT avg(lap_time_ms) FROM train)) - lap_time_ms AS miss
    FROM training_laps LEFT JOIN (SELECT circuit, avg(lap_time_ms) AS mean FROM train GROUP BY circuit) USING (circuit)
    WHERE data_split = 'test' AND lap_time_ms IS NOT NULL)
SELECT circuit, grouping(circuit) = 1 AS is_total, count(*) AS scored, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY ROLLUP (circuit)
