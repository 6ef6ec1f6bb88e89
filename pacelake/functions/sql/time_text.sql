CASE WHEN regexp_full_match($value, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
      AND NOT starts_with($value, '0000')
     THEN timezone('UTC', try_cast(
         $value || CASE WHEN regexp_matches($value, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)) END
