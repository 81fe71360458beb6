SELECT token, category_id, category_name, assignee_group_id, group_name,
    (document ->> 'created_by')::BIGINT AS created_by,
    IF(regexp_full_match(created, (SELECT pattern FROM json_time)) AND created >= '0002',
        TRY_CAST(created AS TIMESTAMPTZ), NULL) AS created_at,
    (SELECT count(*) FROM routes WHERE routes.token = r.token)::INT AS route_count
FROM (SELECT *, document ->> 'created_at' AS created FROM receivers) r
LEFT JOIN categories USING (category_id)
LEFT JOIN site_groups ON group_id = assignee_group_id
