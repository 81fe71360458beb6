WITH shown AS (
    SELECT * REPLACE (coalesce(datacenter, 'null') AS datacenter)
    FROM alerts
    JOIN (
        VALUES (1, 'firing', 'Firing'), (2, 'suppressed', 'Silenced'), (3, 'stale', 'Stale'),
            (4, 'resolved', 'History')
    ) AS headings (place, status, heading) USING (status)
),
crowded AS (SELECT incident_id, place FROM shown GROUP BY ALL HAVING count(*) > 30)
SELECT incident_id, status, datacenter, heading,
    (row_number() OVER (PARTITION BY incident_id ORDER BY place, datacenter))::INT AS section_no,
    count(*) AS alert_count, arg_min(external_url, alert_id) AS heading_link,
    bool_or(coalesce(description, '') != '') AS show_description,
    EXISTS (FROM crowded c WHERE c.incident_id = s.incident_id AND c.place <= s.place) AS collapsed
FROM shown s
GROUP BY incident_id, status, datacenter, heading, place
