SELECT m.*, list_no, lat, lon, alt
FROM meetings m
LEFT JOIN circuits
    ON nullif({{folded: circuit_short_name}}, '')
        IN ({{folded: place}}, {{folded: circuit_name}}, {{folded: circuit_code}})
QUALIFY row_number() OVER (PARTITION BY meeting_key ORDER BY list_no) = 1
