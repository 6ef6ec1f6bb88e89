SELECT sentiment, token, count(*) AS occurrences, sum(count(*)) OVER (PARTITION BY sentiment)::BIGINT AS total_tokens
FROM (SELECT sentiment, unnest({{tokens: cleaned_text}}) AS token FROM {{archive_posts}})
WHERE sentiment <> 'no text'
GROUP BY sentiment, token
QUALIFY occurrences >= 0.0045::DOUBLE * total_tokens
