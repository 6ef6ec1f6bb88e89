SELECT *, CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral'
    ELSE 'no text' END AS sentiment
FROM (
    SELECT * EXCLUDE (words), CASE WHEN length(cleaned_text) >= 3 THEN
        len(list_filter(words, lambda w: w IN ('great', 'brilliant', 'amazing', 'superb', 'perfect', 'fantastic')))
        - len(list_filter(words, lambda w: w IN ('awful', 'terrible', 'boring', 'poor', 'dreadful', 'slow')))
        END::INTEGER AS score
    FROM (
        SELECT *, {{tokens: cleaned_text[1:1000]}} AS words
        FROM (SELECT *, {{cleaned: post_text}} AS cleaned_text FROM $value)))
