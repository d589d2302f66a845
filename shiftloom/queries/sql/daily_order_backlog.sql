-- The state of every order at the end of each of its site's days.
WITH calendar AS (
    SELECT site_id,
           unnest(generate_series(min(event_time)::DATE, max(event_time), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM workorder_history
    GROUP BY site_id
), states AS (
    SELECT site_id, event_date, order_id, arg_max(status, (event_time, seq)) AS status,
           arg_max(priority, (event_time, seq)) AS priority
    FROM calendar
    JOIN workorder_history USING (site_id)
    WHERE event_time::DATE <= event_date
    GROUP BY ALL
)
SELECT site_id, event_date, count(*) FILTER (status = 'queued') AS queued_orders,
       count(*) FILTER (status = 'in_progress') AS in_progress_orders,
       count(*) FILTER (status IN ('queued', 'in_progress') AND priority = 'rush')
           AS open_rush_orders
FROM states
GROUP BY ALL
