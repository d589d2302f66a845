-- Each plan against its site's previous one.
-- uses: _planned_orders
WITH plans AS (
    SELECT site_id, solved_at,
           lag(solved_at) OVER (PARTITION BY site_id ORDER BY solved_at) AS prev_solved_at
    FROM schedule_history
    GROUP BY site_id, solved_at
), earlier AS (
    SELECT p.site_id, p.solved_at, order_id, machine_id AS old_machine, end_minutes AS old_end
    FROM plans p
    JOIN _planned_orders o ON o.site_id = p.site_id AND o.solved_at = prev_solved_at
)
SELECT site_id, solved_at, prev_solved_at,
       count(*) FILTER (old_machine IS NULL) AS added,
       count(*) FILTER (machine_id IS NULL) AS dropped,
       count(*) FILTER (machine_id != old_machine) AS moved,
       count(*) FILTER (machine_id = old_machine AND end_minutes != old_end) AS retimed,
       count(*) FILTER (machine_id = old_machine AND end_minutes = old_end) AS unchanged
FROM _planned_orders
FULL JOIN earlier USING (site_id, solved_at, order_id)
JOIN plans USING (site_id, solved_at)
GROUP BY ALL
