SELECT seq, received_at, token, external_url, status, document ->> 'groupKey' AS group_key,
    alertname, len(sent)::INT AS alert_count, base_title, topic_body, tags
FROM screened
WHERE kind = 'webhook' AND defect IS NULL
