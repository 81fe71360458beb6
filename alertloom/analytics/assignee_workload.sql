SELECT
    CASE WHEN user_id IS NOT NULL THEN 'user' WHEN group_id IS NOT NULL THEN 'group' ELSE 'none' END
        AS assignee_type,
    user_id, group_id, coalesce(username, group_name) AS assignee_name,
    count(*) AS incident_count, count(*) FILTER (NOT closed) AS open_count,
    sum(IF(closed, 0, firing))::BIGINT AS firing_alerts,
    median((epoch_us(closed_at) - epoch_us(created_at)) / 1e6)
        FILTER (closed AND closed_at >= created_at) AS median_close_seconds
FROM (
    SELECT *, assignee_user_id AS user_id,
        IF(assignee_user_id IS NULL, assignee_group_id, NULL) AS group_id,
        (SELECT count(*) FROM alerts a
            WHERE a.incident_id = i.incident_id AND status = 'firing') AS firing
    FROM incidents i WHERE deleted_at IS NULL
)
LEFT JOIN site_users USING (user_id)
LEFT JOIN site_groups USING (group_id)
GROUP BY ALL
