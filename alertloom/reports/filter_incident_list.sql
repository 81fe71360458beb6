SELECT incident_id, category_id, filtered,
    row_number() OVER (
        PARTITION BY category_id ORDER BY bumped_at DESC, incident_id DESC) AS list_position
FROM (
    SELECT *, EXISTS (FROM receivers r WHERE r.category_id = c.category_id) AS filtered
    FROM categories c
)
JOIN incidents USING (category_id)
WHERE deleted_at IS NULL AND (
    NOT filtered
    OR NOT closed AND incident_id IN (SELECT incident_id FROM alerts WHERE status = 'firing')
)
