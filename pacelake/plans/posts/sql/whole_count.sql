coalesce(try_cast(trunc({{number_text: $value}}) AS BIGINT), 0)
