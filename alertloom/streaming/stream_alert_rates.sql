SELECT to_timestamp((epoch_us(received_at) // 900000000 - quarters) * 900) AS window_start,
    datacenter, count(*) AS observations, count(*) FILTER (status = 'firing') AS firing,
    count(*) FILTER (status = 'resolved') AS resolved
FROM observations, range(4) AS back (quarters)
WHERE kind = 'webhook'
GROUP BY ALL
