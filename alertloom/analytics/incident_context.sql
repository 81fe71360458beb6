SELECT i.incident_id, i.datacenter,
    count(*) FILTER (duration IS NOT NULL AND ends_at > created_at) AS in_progress,
    count(*) FILTER (epoch_us(created_at) - epoch_us(starts_at) <= 3600e6) AS started_last_hour,
    max([epoch_us(starts_at), alert_id])[2] AS preceding_alert_id
FROM (
    SELECT incident_id, created_at, arg_min(datacenter, alert_id) AS datacenter
    FROM incidents JOIN alerts USING (incident_id)
    WHERE datacenter IS NOT NULL
    GROUP BY ALL
) i
LEFT JOIN episodes e
    ON e.datacenter = i.datacenter AND e.incident_id != i.incident_id AND starts_at <= created_at
GROUP BY ALL
