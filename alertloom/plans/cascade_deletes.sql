SELECT 'receiver' AS entity, row_id, NULL::BIGINT AS alert_id,
    IF(lost_category, 'category_gone', 'group_gone') AS reason,
    IF(lost_category, category_id, assignee_group_id) AS missing_id
FROM (
    SELECT *,
        category_id IS NOT NULL
            AND category_id NOT IN (SELECT category_id FROM categories) AS lost_category,
        assignee_group_id IS NOT NULL
            AND assignee_group_id NOT IN (SELECT group_id FROM site_groups) AS lost_group
    FROM receivers
)
WHERE lost_category OR lost_group
UNION ALL
SELECT 'alert', NULL, alert_id, 'incident_gone', incident_id
FROM alerts ANTI JOIN incidents USING (incident_id)
