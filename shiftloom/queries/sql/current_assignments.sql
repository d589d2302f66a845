-- Open orders with their latest assignment and the state of its machine.
-- uses: _latest_order_reports, _planned_orders, machine_list
WITH assigned AS (
    FROM _planned_orders QUALIFY solved_at = max(solved_at) OVER (PARTITION BY site_id, order_id)
)
SELECT site_id, order_id, machine_id, solved_at, planned_end_at, m.status AS machine_status,
       machine_id IS NULL OR m.status IS NOT DISTINCT FROM 'down' AS needs_plan
FROM _latest_order_reports o
LEFT JOIN assigned USING (site_id, order_id)
LEFT JOIN machine_list m USING (site_id, machine_id)
WHERE o.status IN ('queued', 'in_progress')
