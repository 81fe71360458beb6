WITH steps AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY token ORDER BY received_at, seq) AS pause
    FROM accepted WHERE kind = 'webhook'
),
runs AS (
    SELECT *,
        count(*) FILTER (pause > 600e6) OVER (PARTITION BY token ORDER BY received_at, seq) AS run
    FROM steps
)
SELECT token, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS webhooks,
    sum(firing_count)::BIGINT AS firing_alerts
FROM runs
GROUP BY token, run
HAVING webhooks >= 5
