-- Each plan's breaches of the planning rules.
-- uses: machine_job_minutes
WITH checked AS (
    SELECT a.*,
           count(*) OVER (PARTITION BY site_id, solved_at, order_id) > 1 AS is_repeated,
           end_minutes::BIGINT - lag(end_minutes) OVER (
               PARTITION BY site_id, solved_at, machine_id ORDER BY end_minutes) < job_minutes
               AS is_too_close,
           (SELECT arg_max(h.status, (event_time, seq))
            FROM machine_history h
            WHERE h.site_id = a.site_id AND h.machine_id = a.machine_id AND event_time <= solved_at
           ) AS status_then
    FROM (SELECT DISTINCT site_id, solved_at, order_id, machine_id, end_minutes
          FROM schedule_history) a
    LEFT JOIN machine_job_minutes USING (site_id, machine_id)
)
SELECT site_id, solved_at, count(*) AS assignments,
       count(DISTINCT order_id) FILTER (is_repeated) AS repeated_orders,
       count(*) FILTER (end_minutes < 1 OR end_minutes > 600) AS outside_horizon,
       count(*) FILTER (is_too_close) AS overlapping,
       count(*) FILTER (status_then = 'down') AS on_down_machine,
       repeated_orders + outside_horizon + overlapping + on_down_machine = 0 AS is_valid
FROM checked
GROUP BY site_id, solved_at
