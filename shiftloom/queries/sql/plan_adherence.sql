-- Each first completion against the last plan that named its order before.
-- uses: order_lead_times, _planned_orders
SELECT o.site_id, completed_at::DATE AS event_date, count(*) AS completed_orders,
       count(planned_end_at) AS planned_orders,
       count(*) FILTER (completed_at <= planned_end_at) AS on_plan_orders,
       avg(date_diff('second', planned_end_at, completed_at)) / 60 AS mean_slip_minutes
FROM (SELECT * FROM order_lead_times WHERE completed_at IS NOT NULL) o
ASOF LEFT JOIN _planned_orders p
    ON o.site_id = p.site_id AND o.order_id = p.order_id AND completed_at > solved_at
GROUP BY ALL
