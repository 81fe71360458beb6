WITH firsts AS (
    FROM observations WHERE is_accepted AND kind = 'webhook'
    QUALIFY row_number() OVER (PARTITION BY seq, identifier ORDER BY pos) = 1
)
SELECT f.seq, f.pos, route_name AS alertname, external_url, identifier, starts_at,
    r.seq AS resolved_seq, (epoch_us(f.received_at) - epoch_us(r.received_at)) / 1e6 AS late_seconds
FROM firsts f JOIN firsts r USING (token, route_name, external_url, identifier, starts_at)
WHERE f.status = 'firing' AND r.status = 'resolved' AND r.seq < f.seq
QUALIFY row_number() OVER (PARTITION BY f.seq, f.pos ORDER BY r.seq) = 1
