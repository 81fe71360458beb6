SELECT token, (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS webhooks,
    count(*) - count(pause) AS fresh, count(*) FILTER (pause <= 60e6) AS retries,
    count(*) FILTER (pause > 60e6) AS reminders,
    coalesce(sum(strlen(body)) FILTER (pause IS NOT NULL), 0)::BIGINT AS repeated_bytes
FROM (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY token, body ORDER BY seq) AS pause
    FROM accepted WHERE kind = 'webhook'
)
GROUP BY ALL
