WITH listed AS (
    SELECT *, CASE WHEN data_type = 'forecast' THEN {{json_elements: body -> 'list'}} END AS periods
    FROM {{usable_payloads}}),
parts AS (
    SELECT payload_id, 0 AS period_no, data_type, list_no, lat, lon, body AS part FROM listed WHERE periods IS NULL
    UNION ALL
    SELECT payload_id, generate_subscripts(periods, 1)::INTEGER, 'forecast_period', list_no, lat, lon, unnest(periods)
    FROM listed)
SELECT * EXCLUDE (part), {{json_bigint: part -> 'dt'}} AS dt FROM parts WHERE json_type(part) = 'OBJECT'
