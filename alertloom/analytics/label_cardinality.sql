SELECT alertname, label_name, sum(uses)::BIGINT AS observations,
    sum(uses) / any_value(total) AS coverage, count(*) AS distinct_values,
    first(label_value ORDER BY uses DESC, label_value) AS top_value
FROM (
    SELECT alertname, total, entry.key AS label_name, entry.value AS label_value, count(*) AS uses
    FROM (
        SELECT alertname, count(*) OVER (PARTITION BY alertname) AS total,
            unnest(map_entries(label_map)) AS entry
        FROM observations
    )
    WHERE entry.key != 'alertname' AND entry.value IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
