SELECT token, alertname,
    (row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, alertname))::INT AS noise_rank,
    count(*) AS episodes, count(DISTINCT incident_id) AS incident_count,
    count(last_suppressed_at) AS silenced, count(*) FILTER (duration <= 600) AS short_lived,
    count(*) / sum(count(*)) OVER (PARTITION BY token) AS episode_share
FROM episodes
WHERE token IS NOT NULL AND alertname IS NOT NULL
GROUP BY token, alertname
QUALIFY noise_rank <= 5
