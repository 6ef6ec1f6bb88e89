CASE WHEN regexp_full_match($value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(trim($value, ' ') AS DOUBLE))
     THEN try_cast(trim($value, ' ') AS DOUBLE) END
