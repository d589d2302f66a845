-- The plain tardiness of the lineup by due time against the cost of the quick plan.
-- uses: dispatch_rush_first, slot_grid
WITH by_due_time AS (
    SELECT site_id, due_minutes, weight * tardy_minutes AS cost,
           row_number() OVER (PARTITION BY site_id ORDER BY due_minutes) AS slot_rank
    FROM dispatch_rush_first
)
SELECT site_id, sum(greatest(end_minutes - due_minutes, 0))::BIGINT AS lower_bound,
       sum(cost)::BIGINT AS dispatch_cost, dispatch_cost - lower_bound AS gap
FROM by_due_time
JOIN slot_grid USING (site_id, slot_rank)
GROUP BY site_id
