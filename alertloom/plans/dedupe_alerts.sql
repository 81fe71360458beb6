SELECT seq, pos, route_name AS alertname, identifier, status, starts_at,
    (count(*) OVER same - 1)::INT AS dropped,
    count(DISTINCT [status]) OVER same > 1 AS conflicting
FROM observations
WINDOW same AS (PARTITION BY seq, route_name, identifier)
QUALIFY pos = min(pos) OVER same
