-- First report, start and completion of each order.
WITH reports AS (
    SELECT *, bool_or(status = 'complete')
                  OVER (PARTITION BY site_id, order_id ORDER BY event_time, seq) AS was_complete
    FROM workorder_history
)
SELECT site_id, order_id, min(event_time) AS first_seen_at,
       min(event_time) FILTER (status = 'in_progress') AS started_at,
       min(event_time) FILTER (status = 'complete') AS completed_at,
       date_diff('minute', first_seen_at, started_at) AS wait_minutes,
       date_diff('minute', first_seen_at, completed_at) AS lead_minutes,
       bool_or(priority = 'rush') AS was_rush,
       bool_or(was_complete AND status IN ('queued', 'in_progress')) AS reopened
FROM reports
GROUP BY site_id, order_id
