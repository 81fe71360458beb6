SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY token, external_url) AS usual_seconds
FROM (
    SELECT seq, token, external_url,
        lag(received_at) OVER (
            PARTITION BY token, external_url ORDER BY received_at, seq) AS gap_start,
        received_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM accepted WHERE kind = 'snapshot'
)
QUALIFY round(gap_seconds * 1e6) > 3 * round(usual_seconds * 1e6)
