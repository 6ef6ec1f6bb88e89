CASE WHEN json_type($value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast($value::VARCHAR AS DOUBLE) END
