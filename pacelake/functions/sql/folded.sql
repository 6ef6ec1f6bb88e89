lower({{trimmed: $value}})
