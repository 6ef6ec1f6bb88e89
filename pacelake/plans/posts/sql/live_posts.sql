WITH parsed AS (
    SELECT msg_offset, msg_value, timezone('UTC', sent_at) AS sent_at,
        body ->> '$.user.name' AS user_name,
        body ->> '$.user.location' AS user_location,
        body ->> '$.user.description' AS user_description,
        {{time_text: body ->> '$.user.created'}} AS user_created,
        {{json_int: body -> '$.user.followers'}} AS followers,
        {{json_int: body -> '$.user.friends'}} AS friends,
        {{json_int: body -> '$.user.favourites'}} AS favourites,
        {{json_boolean: body -> '$.user.verified'}} AS verified,
        {{time_text: body ->> '$.tweet.date'}} AS posted_at,
        body ->> '$.tweet.text' AS post_text,
        list_filter(json_extract_string(body, '$.tweet.hashtags[*]'), lambda tag: tag IS NOT NULL) AS hashtags,
        body ->> '$.tweet.source' AS post_source,
        {{json_boolean: body -> '$.tweet.is_retweet'}} AS is_retweet,
        {{time_text: body ->> '$.metadata.processed_at'}} AS source_processed_at
    FROM (SELECT *, {{json_body: msg_value}} AS body FROM post_messages)
    WHERE body IS NOT NULL)
SELECT * FROM {{with_sentiment: SELECT * FROM parsed}}
