WITH RECURSIVE placed AS (
    SELECT incident_id, incident_id AS root_id, 0 AS depth, created_at
    FROM incidents i
    WHERE NOT EXISTS (
        FROM incidents p WHERE p.incident_id = i.prev_incident_id AND p.incident_id < i.incident_id
    )
    UNION ALL
    SELECT i.incident_id, root_id, depth + 1, p.created_at
    FROM placed p
    JOIN incidents i ON i.prev_incident_id = p.incident_id AND p.incident_id < i.incident_id
)
SELECT incident_id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS chain_size,
    created_at AS chain_started_at
FROM placed
