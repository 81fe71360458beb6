WITH steps AS (
    SELECT seq, external_url,
        lag(seq) OVER (PARTITION BY token, external_url ORDER BY seq) AS prev_seq
    FROM accepted WHERE kind = 'snapshot'
    QUALIFY prev_seq IS NOT NULL
),
listed AS (
    SELECT seq AS listed_in, [alertname] AS boxed_name, identifier, pos, status FROM observations
    QUALIFY row_number() OVER (PARTITION BY seq, alertname, identifier ORDER BY pos) = 1
)
SELECT seq, boxed_name[1] AS alertname, identifier, prev_seq, external_url,
    CASE
        WHEN earlier.pos IS NULL THEN 'appeared'
        WHEN later.pos IS NULL THEN 'vanished'
        ELSE 'status_changed'
    END AS change_kind,
    earlier.status AS old_status, later.status AS new_status
FROM (FROM steps JOIN listed ON listed_in = prev_seq) earlier
FULL JOIN (FROM steps JOIN listed ON listed_in = seq) later
    USING (seq, prev_seq, external_url, boxed_name, identifier)
WHERE earlier.pos IS NULL OR later.pos IS NULL OR earlier.status IS DISTINCT FROM later.status
