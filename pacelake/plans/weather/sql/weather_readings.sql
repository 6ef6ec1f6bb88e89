WITH listed AS (
    SELECT *, CASE data_type WHEN 'forecast' THEN {{json_elements: body -> 'list'}}
                             WHEN 'historical' THEN {{json_elements: body -> 'hourly'}} END AS elements
    FROM {{usable_payloads}}),
items AS (
    SELECT payload_id, list_no, data_type AS kind, 0 AS item_no,
        CASE data_type WHEN 'current' THEN body WHEN 'historical' THEN (body -> 'current') END AS item
    FROM listed
    UNION ALL
    SELECT payload_id, list_no, data_type, generate_subscripts(elements, 1)::INTEGER, unnest(elements) FROM listed),
parts AS (
    SELECT *, if(kind = 'historical', item, (item -> 'main')) AS measures,
        if(kind = 'historical', (item -> 'wind_speed'), (item -> '$.wind.speed')) AS wind
    FROM items)
SELECT payload_id, item_no, list_no, kind, make_timestamp({{json_bigint: item -> 'dt'}} * 1000000) AS valid_at,
    {{json_double: measures -> 'temp'}} AS temp_k,
    {{json_double: measures -> 'humidity'}} AS humidity,
    {{json_double: measures -> 'pressure'}} AS pressure,
    {{json_double: wind}} AS wind_speed,
    {{json_double: item -> 'pop'}} AS pop,
    CASE WHEN len({{json_elements: item -> 'weather'}}) > 0
         THEN list_contains(json_extract_string(item, '$.weather[*].main'), 'Rain') END AS is_rain
FROM parts
WHERE valid_at IS NOT NULL
