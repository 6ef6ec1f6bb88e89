CASE WHEN json_valid($value) AND regexp_matches($value, '^\s*[{]') THEN try_cast($value AS JSON) END
