SELECT seq AS incident_seq, token, alertname, category_id, incident_id AS prev_incident_id,
    received_at AS created_at,
    IF(regexp_full_match(base_title, '[\s\v\x{85}\pZ]*'), 'Untitled alert topic', base_title)
        || IF(firing_count > 0, ' (' || firing_count || ' firing)', '') AS title,
    topic_body,
    list_sort(list_distinct(list_append(tags, IF(firing_count > 0, 'firing', NULL)))) AS tags
FROM accepted
LEFT JOIN routes USING (token, alertname)
ANTI JOIN still_open USING (incident_id)
WHERE kind = 'webhook' AND status IS DISTINCT FROM 'resolved'
QUALIFY row_number() OVER (PARTITION BY token, alertname ORDER BY seq) = 1
