SELECT legacy_id, incident_id, external_url, coalesce(l.identifier, '') AS identifier, status,
    starts_at, graph_url AS generator_url, coalesce(grafana_url, logs_url) AS link_url,
    NULL::VARCHAR AS link_text
FROM legacy_alerts l
WINDOW same AS (PARTITION BY incident_id, external_url)
QUALIFY l.identifier IS NOT NULL OR (
    legacy_id = max(legacy_id) FILTER (l.identifier IS NULL) OVER same
    AND count(l.identifier) OVER same = count(DISTINCT l.identifier) OVER same
)
