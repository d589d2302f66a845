-- Each site's headline figures.
-- uses: tardiness_trend
WITH machines AS (
    SELECT site_id, count(DISTINCT machine_id) AS n FROM machine_history GROUP BY ALL
), work AS (
    SELECT site_id, count(DISTINCT order_id) AS n FROM workorder_history GROUP BY ALL
), plans AS (
    SELECT *, count(*) OVER (PARTITION BY site_id) AS n
    FROM tardiness_trend
    QUALIFY solved_at = max(solved_at) OVER (PARTITION BY site_id)
)
SELECT site_id, coalesce(machines.n, 0) AS machines_tracked, coalesce(work.n, 0) AS orders_tracked,
       coalesce(plans.n, 0) AS batches, solved_at AS latest_solved_at,
       total_tardy AS latest_total_tardy, orders_in_batch AS latest_orders
FROM machines
FULL JOIN work USING (site_id)
FULL JOIN plans USING (site_id)
