-- The cheapest of the plans under five head starts for rush orders.
-- uses: dispatch_rush_first, slot_grid
WITH lineups AS (
    SELECT site_id, order_id, weight, due_minutes, head_start,
           row_number() OVER (PARTITION BY site_id, head_start
                              ORDER BY due_minutes - if(weight = 3, head_start, 0), order_rank)
               AS slot_rank
    FROM (SELECT *, unnest([0, 75, 150, 300, 601]) AS head_start FROM dispatch_rush_first)
), priced AS (
    SELECT site_id, order_id, head_start, machine_id, end_minutes,
           greatest(end_minutes - due_minutes, 0) AS tardy_minutes,
           sum(weight * tardy_minutes) OVER (PARTITION BY site_id, head_start)::BIGINT
               AS weighted_tardiness
    FROM lineups
    JOIN slot_grid USING (site_id, slot_rank)
)
SELECT *
FROM priced
QUALIFY rank() OVER (PARTITION BY site_id ORDER BY weighted_tardiness, head_start) = 1
