SELECT *, {{time_text: post_date}} AS posted_at, {{tags_in: string_split(hashtags, ',')}} AS tags
FROM {{with_sentiment: SELECT * FROM fan_posts}}
