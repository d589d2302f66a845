-- Each remaining job's chance of a breakdown at or before its turn, per machine of the last plan.
-- uses: _planned_orders, machine_list, run_stats_by_type, reference_now
WITH last_plans AS (
    SELECT * FROM _planned_orders QUALIFY solved_at = max(solved_at) OVER (PARTITION BY site_id)
), queued AS (
    SELECT site_id, machine_id, row_number() OVER (PARTITION BY site_id, machine_id) AS turn
    FROM last_plans LEFT JOIN reference_now AS sites USING (site_id)
    WHERE (solved_at + to_minutes(end_minutes) <= sites.reference_now) IS NOT TRUE
), risks AS (
    SELECT site_id, machine_id, type,
           if(status = 'down', 1, 1 - pow(1 - breakdown_rate, turn)) AS chance
    FROM queued
    LEFT JOIN machine_list USING (site_id, machine_id)
    LEFT JOIN run_stats_by_type USING (type)
)
SELECT site_id, machine_id, type, count(*) AS jobs,
       max(chance) AS breakdown_chance, sum(chance) AS expected_orders_hit
FROM risks
GROUP BY ALL
