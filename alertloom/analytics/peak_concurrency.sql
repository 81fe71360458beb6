WITH lasting AS (FROM episodes WHERE duration > 0)
SELECT datacenter, utc_start::DATE AS alert_date, count(*) AS started, max(going) AS peak,
    first(starts_at ORDER BY going DESC, starts_at) AS peak_at
FROM (
    SELECT *, (
        SELECT count(*) FROM lasting b
        WHERE b.datacenter IS NOT DISTINCT FROM a.datacenter
            AND b.starts_at <= a.starts_at AND b.ends_at > a.starts_at
    ) AS going
    FROM lasting a
)
GROUP BY ALL
