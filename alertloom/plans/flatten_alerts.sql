SELECT seq, pos, kind, external_url, alertname, datacenter, identifier, status, starts_at, ends_at,
    description, generator_url, link_url, link_text
FROM observations
