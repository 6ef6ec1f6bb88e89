($value::DOUBLE - min($value) FILTER (data_split = 'train') OVER ())
    / coalesce(nullif(
        max($value::DOUBLE) FILTER (data_split = 'train') OVER ()
            - min($value) FILTER (data_split = 'train') OVER (), 0), 1)
