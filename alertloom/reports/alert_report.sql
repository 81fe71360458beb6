SELECT alert_id, incident_id,
    strftime(s, '%Y-%m-%d %H:%M') || CASE
        WHEN e IS NULL THEN ''
        WHEN e::DATE = s::DATE THEN strftime(e, ' - %H:%M')
        ELSE strftime(e, ' - %Y-%m-%d %H:%M')
    END AS time_range,
    IF(link_text != '', link_text, 'Open Link') AS link_label,
    '**' || identifier || '** - ' || coalesce(datacenter, 'null')
        || strftime(s, ' - [date=%Y-%m-%d time=%H:%M:%S.%gZ')
        || ' displayedTimezone=UTC format="YYYY-MM-DD HH:mm"]'
        || IF(description != '', ' - ' || description, '') AS summary
FROM (SELECT *, starts_at AT TIME ZONE 'UTC' AS s, ends_at AT TIME ZONE 'UTC' AS e FROM alerts)
