WITH best AS (
    SELECT msg_offset, language, sum(weight)::BIGINT AS total
    FROM (SELECT msg_offset, unnest({{tokens: cleaned_text}}) AS token FROM {{live_posts}})
    JOIN {{language_token_profile}} USING (token)
    GROUP BY msg_offset, language
    HAVING total > 0
    QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY total DESC, language) = 1)
SELECT msg_offset, coalesce(language, 'unknown') AS language, coalesce(total, 0) AS score
FROM {{live_posts}} LEFT JOIN best USING (msg_offset)
