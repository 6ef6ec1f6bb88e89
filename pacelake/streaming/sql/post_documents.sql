SELECT msg_offset, user_name, user_location, user_description, user_created, followers, friends, favourites, verified,
    posted_at, post_text, hashtags, post_source, is_retweet, sentiment, language AS detected_language
FROM {{live_posts}} JOIN {{post_language_by_profile}} USING (msg_offset)
