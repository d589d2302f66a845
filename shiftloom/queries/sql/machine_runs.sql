-- A run is a running event directly followed by an idle or down event.
-- uses: machine_transitions
SELECT seq, site_id, machine_id, prev_type AS type, prev_time AS started_at, event_time AS ended_at,
       date_diff('minute', prev_time, event_time) AS duration_minutes,
       (status = 'down')::INT AS ended_in_breakdown
FROM machine_transitions
WHERE prev_status = 'running' AND status IN ('idle', 'down')
