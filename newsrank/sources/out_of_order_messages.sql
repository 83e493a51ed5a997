-- Messages (one per feed_offset) arriving after a message with a later event time.
WITH messages AS (
    SELECT feed_offset, any_value(article_key) AS article_key, any_value(event_time) AS event_time,
           any_value(received_at) AS received_at
    FROM article_feed GROUP BY feed_offset
),
ordered AS (
    SELECT *, max(event_time) OVER (
        ORDER BY received_at, feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM messages
)
SELECT
    feed_offset,
    article_key,
    event_time,
    received_at,
    floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0)::BIGINT AS lag_seconds,
    floor((epoch_us(latest_before) - epoch_us(event_time)) / 1000000.0)::BIGINT AS behind_seconds
FROM ordered
WHERE latest_before > event_time
