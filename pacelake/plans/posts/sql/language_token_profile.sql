SELECT language, token, count(*) AS occurrences,
    (count(*) * 1000000 // sum(count(*)) OVER (PARTITION BY language))::BIGINT AS weight
FROM (SELECT language_label AS language, unnest({{tokens: cleaned_text}}) AS token FROM {{archive_posts}})
WHERE language IS NOT NULL
GROUP BY language, token
