SELECT incident_id, count(*) FILTER (status = 'firing') AS firing_count,
    list_sort(list_distinct(list(datacenter))) AS datacenters,
    IF(regexp_matches(base_title, '[^\s\v\x{85}\pZ]'), base_title, 'Untitled alert topic')
        || IF(firing_count > 0, ' (' || firing_count || ' firing)', '') AS title
FROM incidents LEFT JOIN alerts USING (incident_id)
GROUP BY incident_id, base_title
