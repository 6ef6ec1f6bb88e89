regexp_extract_all(lower($value), '\p{L}+')
