-- The state of every machine and order at the time of each plan, counted.
WITH plans AS (
    SELECT DISTINCT site_id, solved_at FROM schedule_history
), machines AS (
    SELECT site_id, solved_at, machine_id, arg_max(status, (event_time, seq)) = 'down' AS is_down
    FROM plans
    JOIN machine_history USING (site_id)
    WHERE event_time <= solved_at
    GROUP BY ALL
), work AS (
    SELECT site_id, solved_at, order_id,
           arg_max(status, (event_time, seq)) IN ('queued', 'in_progress') AS is_open,
           arg_max(priority, (event_time, seq)) = 'rush' AS is_rush
    FROM plans
    JOIN workorder_history USING (site_id)
    WHERE event_time <= solved_at
    GROUP BY ALL
)
SELECT site_id, solved_at, count(machine_id) AS machines_known,
       count(*) FILTER (is_down) AS machines_down, count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND is_rush) AS open_rush_orders
FROM (FROM plans UNION ALL BY NAME FROM machines UNION ALL BY NAME FROM work)
GROUP BY ALL
