SELECT entry.key AS label_name, entry.value AS label_value, count(*) AS estimate, total_observations
FROM (
    SELECT count(*) OVER () AS total_observations, unnest(map_entries(label_map)) AS entry
    FROM observations
)
WHERE entry.value IS NOT NULL
GROUP BY label_name, label_value, total_observations
HAVING estimate * 100 >= total_observations
