WITH offered AS (
    SELECT incident_id, unnest(tags) AS tag FROM incidents
    UNION SELECT incident_id, datacenter FROM alerts
    UNION SELECT incident_id, unnest(tags)
    FROM accepted JOIN routes USING (token, alertname) WHERE kind = 'webhook'
),
wanted AS (
    SELECT incident_id, list(tag ORDER BY tag) AS result
    FROM (
        FROM offered WHERE tag != 'firing'
        UNION SELECT incident_id, 'firing' FROM alerts WHERE status = 'firing'
    )
    GROUP BY incident_id
)
SELECT incident_id, result AS tags,
    [tag FOR tag IN result IF NOT list_contains(had, tag)] AS added,
    [tag FOR tag IN had IF NOT list_contains(result, tag)] AS removed
FROM (
    SELECT incident_id, coalesce(result, []) AS result, list_distinct(coalesce(tags, [])) AS had
    FROM still_open LEFT JOIN wanted USING (incident_id)
)
