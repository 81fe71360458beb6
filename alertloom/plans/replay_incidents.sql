SELECT incident_seq, token, alertname, arg_min(received_at, seq) AS created_at,
    lag(incident_seq) OVER (PARTITION BY token, alertname ORDER BY incident_seq) AS prev_seq,
    min(seq) FILTER (kind = 'control') AS closed_seq,
    min(received_at) FILTER (kind = 'control') AS closed_at,
    count(*) FILTER (kind = 'webhook') AS webhook_count,
    count(DISTINCT external_url) FILTER (kind = 'webhook') AS source_count
FROM replayed
WHERE incident_seq IS NOT NULL
GROUP BY incident_seq, token, alertname
