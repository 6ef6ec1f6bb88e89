SELECT payload_id, timezone('UTC', fetched_at) AS fetched_at, data_type, body, list_no, lat, lon
FROM (SELECT *, {{json_body: payload}} AS body, {{folded: circuit}} AS asked FROM weather_payloads)
JOIN circuits ON asked IN ('current', {{folded: place}})
WHERE body IS NOT NULL
QUALIFY list_no = min(list_no) OVER (PARTITION BY payload_id)
