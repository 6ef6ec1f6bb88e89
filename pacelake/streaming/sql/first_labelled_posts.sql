SELECT msg_offset, sent_at::DATE AS sent_day, post_text, sentiment AS first_sentiment FROM {{live_posts}}
