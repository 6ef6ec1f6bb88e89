SELECT driver_number, date_trunc('week', posted_at)::DATE AS week_start, last_name, count(*) AS posts,
    count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'negative') AS negative,
    (positive - negative) / posts AS net_sentiment
FROM (SELECT posted_at, sentiment, unnest(list_distinct({{tokens: cleaned_text}})) AS token FROM {{archive_posts}})
JOIN {{driver_entries}} ON token = lower(last_name)
WHERE posted_at IS NOT NULL
GROUP BY 1, 2, 3
