WITH daily AS (
    SELECT datacenter, midnight::DATE AS alert_date,
        count(*) FILTER (utc_start::DATE = midnight::DATE) AS episodes
    FROM episodes,
        range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) AS days (midnight)
    WHERE datacenter IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(episodes) OVER before AS baseline_mean,
    stddev_pop(episodes) OVER before AS baseline_stddev,
    episodes >= 5 AND episodes > baseline_mean + 3 * baseline_stddev + 1e-9 AS anomalous
FROM daily
WINDOW before AS (
    PARTITION BY datacenter ORDER BY alert_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY alert_date >= DATE '2026-01-29'
