"""Apply deliveries to incidents and their alerts.

The rules are defined per delivery but evaluated over a whole feed in one batch.
`replay.Replay` orchestrates the steps:

    feed -> routing -> episodes (with sweeps) -> changes -> revisions -> new state

Stored incidents are identified by `incident_id`, and all others by `incident_seq`, the `seq` of
the webhook that opened them. This package combines the two in the `incident` struct.
"""
