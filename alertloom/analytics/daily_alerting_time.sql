WITH spans AS (
    SELECT token, utc_start,
        IF(duration IS NULL, TIMESTAMP '2026-07-01', ends_at AT TIME ZONE 'UTC') AS utc_end
    FROM episodes
    WHERE token IS NOT NULL AND (duration > 0 OR status IN ('firing', 'suppressed')
        AND incident_id IN (SELECT incident_id FROM still_open))
),
edges AS (
    SELECT token, midnight::DATE AS alert_date,
        unnest([greatest(utc_start, midnight), least(utc_end, midnight + INTERVAL 1 DAY)])
            AS moment,
        unnest([1, -1]) AS change
    FROM spans
    JOIN range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) AS days (midnight)
        ON utc_start < midnight + INTERVAL 1 DAY AND utc_end > midnight
),
levels AS (
    SELECT token, alert_date, sum(sum(change)) OVER in_order AS going,
        epoch_us(lead(moment) OVER in_order) - epoch_us(moment) AS lasts
    FROM edges
    GROUP BY token, alert_date, moment
    WINDOW in_order AS (PARTITION BY token, alert_date ORDER BY moment)
)
SELECT token, alert_date, sum(lasts) FILTER (going > 0) / 1e6 AS alerting_seconds,
    count(*) FILTER (going = 0) AS stretches
FROM levels
GROUP BY ALL
