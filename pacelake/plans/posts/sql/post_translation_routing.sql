SELECT cleaned_text, language, count(*) AS posts, min(msg_offset) AS first_offset
FROM {{live_posts}} JOIN {{post_language_by_profile}} USING (msg_offset)
WHERE language <> 'en' AND length(cleaned_text) >= 3
GROUP BY ALL
