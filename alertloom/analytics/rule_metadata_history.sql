WITH marked AS (
    SELECT *, [topic_title, topic_body, topic_tags] AS notes,
        notes IS DISTINCT FROM lag(notes) OVER (PARTITION BY token, alertname ORDER BY seq)
            AS is_new
    FROM accepted WHERE kind = 'webhook'
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY token, alertname ORDER BY seq) AS number
    FROM marked
)
SELECT token, alertname, number::INT AS version_no, topic_title, topic_body, topic_tags,
    min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY token, alertname ORDER BY number) AS to_seq,
    arg_min(received_at, seq) AS valid_from, count(*) AS webhook_count
FROM numbered
GROUP BY token, alertname, number, topic_title, topic_body, topic_tags
