WITH codes AS {{category_codes}}
SELECT named.*, coalesce(r.code, -1) AS race_code, coalesce(c.code, -1) AS circuit_code,
    coalesce(d.code, -1) AS driver_code, coalesce(t.code, -1) AS constructor_code
FROM $value named
LEFT JOIN codes r ON r.feature = 'race' AND r.category = race
LEFT JOIN codes c ON c.feature = 'circuit' AND c.category = circuit
LEFT JOIN codes d ON d.feature = 'driver' AND d.category = driver
LEFT JOIN codes t ON t.feature = 'constructor' AND t.category = constructor
