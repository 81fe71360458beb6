SELECT seq, j.received_at, j.token, j.external_url,
    count(pos)::INT AS alert_count,
    count(*) FILTER (o.status = 'firing')::INT AS firing_count,
    count(*) FILTER (o.status = 'suppressed')::INT AS suppressed_count,
    count(pos) FILTER (coalesce(o.status, '') NOT IN ('firing', 'suppressed'))::INT AS other_count,
    count(DISTINCT o.alertname)::INT AS alertname_count
FROM screened j LEFT JOIN observations o USING (seq)
WHERE j.kind = 'snapshot' AND defect IS NULL
GROUP BY ALL
