CASE WHEN json_type($value) = 'ARRAY' THEN json_extract($value, '$[*]') END
