-- The unfinished orders of the plan in force on each machine that broke down.
-- uses: _planned_orders
WITH breakdowns AS (
    SELECT DISTINCT seq, site_id, machine_id, event_time,
           (SELECT max(solved_at) FROM schedule_history s
            WHERE s.site_id = h.site_id AND solved_at < event_time) AS solved_at
    FROM machine_history h
    WHERE status = 'down'
)
SELECT seq, order_id, site_id, machine_id, event_time, solved_at, planned_end_at
FROM breakdowns
JOIN _planned_orders USING (site_id, solved_at, machine_id)
WHERE planned_end_at > event_time
