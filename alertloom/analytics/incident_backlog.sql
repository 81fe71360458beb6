SELECT category_id, report_date,
    count(*) FILTER (opened_on = report_date) AS opened_count,
    count(*) FILTER (closed_on = report_date) AS closed_count,
    count(*) FILTER (opened_on <= report_date AND coalesce(closed_on > report_date, true))
        AS backlog
FROM (
    SELECT category_id, midnight::DATE AS report_date
    FROM categories,
        range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) AS days (midnight)
)
LEFT JOIN (
    SELECT category_id, (created_at AT TIME ZONE 'UTC')::DATE AS opened_on,
        IF(closed, (greatest(created_at, closed_at) AT TIME ZONE 'UTC')::DATE, NULL) AS closed_on
    FROM incidents WHERE deleted_at IS NULL
) USING (category_id)
GROUP BY ALL
