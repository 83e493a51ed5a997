-- One row per feed_offset (copies are identical) with the number of copies.
SELECT
    feed_offset,
    any_value(article_key) AS article_key,
    any_value(payload) AS payload,
    any_value(event_time) AS event_time,
    any_value(received_at) AS received_at,
    count(*) AS n_copies
FROM article_feed
GROUP BY feed_offset
