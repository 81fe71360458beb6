-- The JSON in the input tables, taken apart. Every statement may use these names.
WITH
json_time AS (
    SELECT '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)' AS pattern
),
receivers AS (
    SELECT row_id, store_key AS token, document,
        (document ->> 'category_id')::BIGINT AS category_id,
        (document ->> 'assignee_group_id')::BIGINT AS assignee_group_id
    FROM (SELECT *, TRY_CAST(store_value AS JSON) AS document FROM store_rows)
    WHERE plugin_name = 'alert-intake' AND json_type(document) = 'OBJECT'
),
routes AS (
    SELECT token, entry.key AS alertname, entry.value AS incident_id
    FROM (
        SELECT token, unnest(map_entries((document -> 'topic_map')::MAP(VARCHAR, BIGINT))) AS entry
        FROM receivers
    )
    WHERE entry.value IS NOT NULL
),
still_open AS (SELECT * FROM incidents WHERE NOT closed AND deleted_at IS NULL),
envelopes AS (
    SELECT *,
        document ->> 'externalURL' AS external_url,
        document ->> 'status' AS status,
        document ->> 'action' AS action,
        CASE kind
            WHEN 'webhook' THEN document ->> '$.commonLabels.alertname'
            WHEN 'control' THEN document ->> 'alertname'
        END AS alertname,
        CASE kind
            WHEN 'webhook' THEN TRY_CAST(document -> 'alerts' AS JSON[])
            WHEN 'snapshot' THEN TRY_CAST(document -> 'data' AS JSON[])
        END AS sent,
        document ->> '$.commonAnnotations.topic_title' AS topic_title,
        document ->> '$.commonAnnotations.topic_body' AS topic_body,
        document ->> '$.commonAnnotations.topic_tags' AS topic_tags,
        coalesce(topic_title, array_to_string(
            [e.key || ': ' || e.value
                FOR e IN map_entries((document -> 'groupLabels')::MAP(VARCHAR, VARCHAR))],
            ', '), '') AS base_title,
        list_sort(list_distinct(list_concat(
            [document ->> '$.commonLabels.datacenter'],
            coalesce(string_split(nullif(rtrim(topic_tags, ','), ''), ','), [])))) AS tags
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM (SELECT DISTINCT * FROM deliveries))
),
sent_alerts AS (
    SELECT seq, received_at, token, kind, external_url, pos::INT AS pos,
        (alert -> 'labels')::MAP(VARCHAR, VARCHAR) AS label_map,
        alert ->> '$.labels.alertname' AS alertname,
        coalesce(envelope_name, alertname) AS route_name,
        alert ->> '$.labels.datacenter' AS datacenter,
        coalesce(alert ->> '$.labels.id', '') AS identifier,
        IF(state = 'active', 'firing', state) AS status,
        IF(regexp_full_match(start_text, pattern) AND start_text >= '0002',
            TRY_CAST(start_text AS TIMESTAMPTZ), NULL) AS starts_at,
        IF(regexp_full_match(end_text, pattern) AND end_text >= '0002' AND state = 'resolved',
            TRY_CAST(end_text AS TIMESTAMPTZ), NULL) AS ends_at,
        alert ->> '$.annotations.description' AS description,
        alert ->> 'generatorURL' AS generator_url,
        alert ->> '$.annotations.link_url' AS link_url,
        alert ->> '$.annotations.link_text' AS link_text
    FROM json_time, (
        SELECT *, alert ->> 'startsAt' AS start_text, alert ->> 'endsAt' AS end_text,
            IF(json_type(alert, 'status') = 'OBJECT', alert ->> '$.status.state',
                alert ->> 'status') AS state
        FROM (
            SELECT seq, received_at, token, kind, external_url, alertname AS envelope_name,
                unnest(sent) AS alert, generate_subscripts(sent, 1) - 1 AS pos
            FROM envelopes
        )
    )
),
screened AS (
    SELECT e.*, c.category_id,
        IF(sent IS NULL, NULL, coalesce(firing, 0))::INT AS firing_count,
        CASE
            WHEN coalesce(kind, '') NOT IN ('webhook', 'snapshot', 'control') THEN 'unknown_kind'
            WHEN json_type(e.document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN kind != 'snapshot' AND alertname IS NULL THEN 'no_alertname'
            WHEN kind != 'control' AND external_url IS NULL THEN 'no_source'
            WHEN kind != 'control' AND sent IS NULL THEN 'no_alerts'
            WHEN unlabelled THEN 'no_labels'
            WHEN undated THEN 'no_start'
        END AS defect,
        CASE
            WHEN NOT regexp_full_match(coalesce(token, ''), '[0-9a-f]{64}') THEN 'bad_token'
            WHEN r.row_id IS NULL THEN 'unknown_receiver'
            WHEN c.category_id IS NULL THEN 'no_category'
            ELSE defect
        END AS reason
    FROM envelopes e
    LEFT JOIN (
        SELECT seq, count(*) FILTER (status = 'firing') AS firing,
            bool_or(label_map IS NULL) AS unlabelled,
            bool_or(status = 'firing' AND starts_at IS NULL) AS undated
        FROM sent_alerts GROUP BY seq
    ) USING (seq)
    LEFT JOIN receivers r USING (token)
    LEFT JOIN categories c ON c.category_id = r.category_id
),
accepted AS (SELECT * FROM screened WHERE reason IS NULL),
observations AS (
    SELECT a.*, reason IS NULL AS is_accepted
    FROM sent_alerts a JOIN screened USING (seq)
    WHERE defect IS NULL
),
-- The first observation of each alert key in a delivery, along stored routes to open incidents.
routed AS (
    SELECT o.*, r.incident_id
    FROM observations o
    JOIN routes r ON r.token = o.token AND r.alertname = o.route_name
    WHERE is_accepted AND r.incident_id IN (SELECT incident_id FROM still_open)
    QUALIFY row_number() OVER (PARTITION BY seq, r.incident_id, identifier ORDER BY pos) = 1
),
-- Webhooks and closes on an empty site, with the webhook that opened the incident they reach.
replayed AS (
    SELECT *, min(seq) FILTER (kind = 'webhook' AND status IS DISTINCT FROM 'resolved')
        OVER (PARTITION BY token, alertname, closes_before ORDER BY seq) AS incident_seq
    FROM (
        SELECT *, count(*) FILTER (kind = 'control') OVER (
            PARTITION BY token, alertname ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closes_before
        FROM accepted WHERE kind = 'webhook' OR (kind = 'control' AND action = 'close')
    )
),
episodes AS (
    SELECT a.*, i.token, i.alertname, i.category_id, i.incident_id IS NOT NULL AS has_incident,
        starts_at AT TIME ZONE 'UTC' AS utc_start,
        IF(status = 'resolved' AND ends_at >= starts_at,
            (epoch_us(ends_at) - epoch_us(starts_at)) / 1e6, NULL) AS duration
    FROM alerts a LEFT JOIN incidents i ON i.incident_id = a.incident_id
)
