SELECT external_url, count(*) AS occurrences, count(*) FILTER (seconds < 0) AS early,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 19 + 19) // 20] AS p95_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT external_url, (epoch_us(min(received_at)) - epoch_us(starts_at)) / 1e6 AS seconds
    FROM observations
    WHERE kind = 'webhook' AND status = 'firing'
        AND starts_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    GROUP BY external_url, route_name, identifier, starts_at
)
GROUP BY ALL
