trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce($value, ''),
    '(http|www)[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'),
    '@[\p{L}\p{N}_]+', '', 'g'),
    '[0-9#*]\x{FE0F}?\x{20E3}', '', 'g'),
    '[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}.!?,]', '', 'g'),
    '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ')
