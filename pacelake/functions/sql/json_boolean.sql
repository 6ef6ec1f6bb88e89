CASE WHEN json_type($value) = 'BOOLEAN' THEN $value::VARCHAR = 'true' END
