WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY alertname) AS slots
    FROM (
        SELECT DISTINCT alertname, external_url, time_bucket(INTERVAL 10 MINUTES, utc_start) AS span
        FROM episodes WHERE alertname IS NOT NULL
    )
)
SELECT a.alertname AS name_a, b.alertname AS name_b, count(*) AS together,
    a.slots AS slots_a, b.slots AS slots_b,
    count(*) * (SELECT count(DISTINCT (external_url, span)) FROM members) / (a.slots * b.slots)
        AS lift
FROM members a JOIN members b USING (external_url, span)
WHERE a.alertname < b.alertname
GROUP BY name_a, name_b, slots_a, slots_b
HAVING together >= 2
