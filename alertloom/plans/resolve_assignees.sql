SELECT incident_seq, coalesce(person, team) AS requested,
    CASE
        WHEN person IS NOT NULL THEN IF(assignee_user_id IS NULL, 'unknown_user', 'user')
        WHEN team IS NOT NULL THEN IF(assignee_group_id IS NULL, 'unknown_group', 'group')
        ELSE 'none'
    END AS outcome,
    assignee_user_id, assignee_group_id
FROM (
    SELECT *,
        (SELECT min(user_id) FROM site_users
            WHERE lower(username) = lower(person)) AS assignee_user_id,
        (SELECT min(group_id) FROM site_groups
            WHERE person IS NULL AND lower(group_name) = lower(team)) AS assignee_group_id
    FROM (
        SELECT incident_seq, document ->> '$.commonAnnotations.topic_assignee' AS person,
            document ->> '$.commonAnnotations.topic_group_assignee' AS team
        FROM replayed WHERE seq = incident_seq
    )
)
