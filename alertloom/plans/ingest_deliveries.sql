SELECT seq, kind, token, reason IS NULL AS accepted, reason,
    IF(reason IS NULL, len(sent), NULL)::INT AS alert_count
FROM screened
