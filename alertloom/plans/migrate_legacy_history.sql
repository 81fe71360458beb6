WITH histories AS (
    SELECT field_id, incident_id, TRY_CAST(field_value AS JSON) -> '$.alerts[*]' AS elements
    FROM incident_fields JOIN incidents USING (incident_id)
    WHERE field_name = 'alert_history' AND (NOT closed AND deleted_at IS NULL OR incident_id IN (
        SELECT incident_id FROM incident_fields
        WHERE field_name = 'alert_history_version' AND field_value = '2'
    ))
),
elements AS (
    SELECT field_id, pos::INT AS pos, incident_id, e ->> 'external_url' AS external_url,
        e ->> 'id' AS id, e ->> 'status' AS status, e ->> 'datacenter' AS datacenter,
        e ->> 'description' AS description,
        [IF(regexp_full_match(t, pattern) AND t >= '0002', TRY_CAST(t AS TIMESTAMPTZ), NULL)
            FOR t IN [e ->> 'starts_at', e ->> 'ends_at']] AS times,
        e ->> 'graph_url' AS generator_url,
        coalesce(e ->> 'grafana_url', e ->> 'logs_url') AS link_url
    FROM json_time, (
        SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS pos FROM histories
    )
)
SELECT field_id, pos, incident_id, external_url, coalesce(id, '') AS identifier, status, datacenter,
    description, times[1] AS starts_at, times[2] AS ends_at, generator_url, link_url
FROM elements
WHERE status IS NOT NULL AND external_url IS NOT NULL AND times[1] IS NOT NULL
WINDOW same AS (PARTITION BY incident_id, external_url)
QUALIFY id IS NOT NULL OR (
    [field_id, pos] = max([field_id, pos]) FILTER (id IS NULL) OVER same
    AND count(id) OVER same = count(DISTINCT id) OVER same
)
