SELECT external_url, last_heard_at, snapshot_seq,
    IF(snapshot_seq IS NULL, NULL, coalesce(firing, 0))::INT AS firing_count,
    IF(snapshot_seq IS NULL, NULL, coalesce(suppressed, 0))::INT AS suppressed_count,
    epoch_us(max(last_heard_at) OVER ()) - epoch_us(last_heard_at) > 12 * 3600e6 AS silent
FROM (
    SELECT external_url, max(received_at) AS last_heard_at,
        max(seq) FILTER (kind = 'snapshot') AS snapshot_seq
    FROM screened WHERE defect IS NULL AND kind != 'control'
    GROUP BY ALL
)
LEFT JOIN (
    SELECT seq AS snapshot_seq, count(*) FILTER (status = 'firing') AS firing,
        count(*) FILTER (status = 'suppressed') AS suppressed
    FROM observations GROUP BY ALL
) USING (snapshot_seq)
