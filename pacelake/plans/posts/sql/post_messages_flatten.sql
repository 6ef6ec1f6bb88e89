SELECT msg_offset, user_name, user_location, user_description, user_created, followers AS user_followers,
    friends AS user_friends, favourites AS user_favourites, verified::VARCHAR AS user_verified, posted_at AS post_date,
    post_text, coalesce(array_to_string(hashtags, ','), '') AS hashtags, post_source, is_retweet::VARCHAR AS is_retweet,
    source_processed_at
FROM {{live_posts}}
