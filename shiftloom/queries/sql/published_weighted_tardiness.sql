-- Each plan's objective under the priorities of its time.
-- uses: _planned_orders
WITH weighted AS (
    SELECT p.*,
           (SELECT arg_max(priority, (event_time, seq))
            FROM workorder_history w
            WHERE w.site_id = p.site_id AND w.order_id = p.order_id AND event_time <= solved_at
           ) AS priority_then
    FROM _planned_orders p
)
SELECT site_id, solved_at, count(*) AS order_count,
       count(*) FILTER (priority_then = 'rush') AS rush_orders,
       count(*) FILTER (tardy_minutes > 0) AS tardy_orders,
       sum(if(priority_then = 'rush', 3, 1) * tardy_minutes::BIGINT)::BIGINT AS weighted_tardiness
FROM weighted
GROUP BY ALL
