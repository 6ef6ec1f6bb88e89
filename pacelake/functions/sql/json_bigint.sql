CASE WHEN json_type($value) IN ('BIGINT', 'UBIGINT') THEN try_cast($value::VARCHAR AS BIGINT) END
