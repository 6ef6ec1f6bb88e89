list_distinct(list_transform($value, lambda tag: nullif({{folded: tag}}, '')))
