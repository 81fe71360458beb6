SELECT token, kind, reason, count(*) AS deliveries, min(received_at) AS first_seen,
    max(received_at) AS last_seen, max(seq) AS last_seq
FROM screened
GROUP BY ALL
