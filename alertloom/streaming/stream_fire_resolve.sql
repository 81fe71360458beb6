SELECT *,
    CASE
        WHEN fired_at IS NOT NULL AND resolved_at IS NOT NULL THEN 'paired'
        WHEN fired_at IS NOT NULL THEN 'unresolved'
        ELSE 'unannounced'
    END AS pair_state,
    (epoch_us(resolved_at) - epoch_us(fired_at)) / 1e6 AS open_seconds
FROM (
    SELECT external_url, route_name AS alertname, identifier, starts_at,
        min(received_at) FILTER (status = 'firing') AS fired_at,
        min(received_at) FILTER (status = 'resolved') AS resolved_at
    FROM observations
    WHERE kind = 'webhook' AND status IN ('firing', 'resolved') AND starts_at IS NOT NULL
    GROUP BY ALL
)
