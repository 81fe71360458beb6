WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY incident_id) AS size
    FROM (SELECT DISTINCT incident_id, external_url, identifier FROM alerts WHERE identifier != '')
    QUALIFY size >= 3
)
SELECT a.incident_id AS incident_a, b.incident_id AS incident_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM targets a JOIN targets b USING (external_url, identifier)
WHERE a.incident_id < b.incident_id
GROUP BY incident_a, incident_b, a.size, b.size
HAVING 5 * shared >= 3 * (a.size + b.size - shared)
