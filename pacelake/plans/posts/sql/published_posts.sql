SELECT post_no, user_name, user_location, user_description, user_created,
    {{whole_count: user_followers}} AS followers,
    {{whole_count: user_friends}} AS friends,
    {{whole_count: user_favourites}} AS favourites,
    coalesce(lower(user_verified) = 'true', false) AS verified, post_date, post_text,
    coalesce(list_transform(string_split(nullif(hashtags, ''), ','), lambda tag: {{trimmed: tag}}), []) AS hashtags,
    post_source, coalesce(lower(is_retweet) = 'true', false) AS is_retweet
FROM fan_posts
