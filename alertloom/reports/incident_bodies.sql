SELECT i.incident_id,
    concat(
        i.topic_body,
        IF(i.prev_incident_id IS NULL, '', E'\n\n'),
        '[Previous alert](https://forum.example/t/' || p.incident_id || ') '
            || strftime(p.created_at AT TIME ZONE 'UTC', '[date=%Y-%m-%d time=%H:%M:%S')
            || E' format="YYYY-MM-DD HH:mm" displayedTimezone="UTC"]\n\n'
    ) AS body,
    p.incident_id IS NOT NULL AS linked
FROM incidents i
LEFT JOIN incidents p ON p.incident_id = i.prev_incident_id AND p.deleted_at IS NULL
