SELECT seq, kind, IF(reason = defect, 'malformed', coalesce(reason, 'accepted')) AS verdict,
    IF(reason IS NULL, len(sent), NULL)::INT AS alert_count,
    IF(reason IS NULL, firing_count, NULL) AS firing_count
FROM screened
