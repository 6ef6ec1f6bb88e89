WITH features AS (
    SELECT unnest(['latitude', 'longitude', 'altitude', 'car_number', 'lap_number', 'lap_position', 'pit_stop',
        'pit_count', 'pit_time_ms']) AS feature, unnest(range(9)) AS place),
both_sides AS (
    SELECT true AS is_live, * FROM {{lap_messages_parse}} WHERE id IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)
    UNION ALL BY NAME
    SELECT false AS is_live, * FROM {{training_rows}} WHERE data_split = 'train'),
numbers AS (
    SELECT is_live, unnest(range(9)) AS place,
        unnest([latitude, longitude, altitude, car_number, lap_number, lap_position, pit_stop, pit_count,
            pit_time_ms]) AS x
    FROM both_sides),
ranges AS (SELECT place, min(x) AS train_min, max(x) AS train_max FROM numbers WHERE NOT is_live GROUP BY place)
SELECT feature, train_min, train_max, count(is_live) - count(x) AS missing,
    count(*) FILTER (x < train_min) AS below, count(*) FILTER (x > train_max) AS above,
    count(x) FILTER (train_min IS NULL OR x BETWEEN train_min AND train_max) AS inside
FROM features LEFT JOIN ranges USING (place) LEFT JOIN (SELECT * FROM numbers WHERE is_live) USING (place)
GROUP BY feature, train_min, train_max
