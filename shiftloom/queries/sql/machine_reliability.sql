-- Mean time between breakdowns and mean time to repair.
-- uses: machine_list, machine_runs, machine_status_periods
WITH worked AS (
    SELECT site_id, machine_id, count(*) AS n, sum(duration_minutes) AS total,
           sum(ended_in_breakdown) AS failures
    FROM machine_runs
    GROUP BY ALL
), repaired AS (
    SELECT site_id, machine_id, count(*) AS n,
           avg(date_diff('second', valid_from, valid_to)) AS mean
    FROM machine_status_periods
    WHERE status = 'down' AND valid_to IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, machine_id, coalesce(worked.n, 0) AS runs,
       coalesce(total, 0)::BIGINT AS run_minutes,
       coalesce(failures, 0)::BIGINT AS breakdowns, total / nullif(failures, 0) AS mtbf_minutes,
       coalesce(repaired.n, 0) AS repairs, mean / 60 AS mttr_minutes
FROM machine_list
LEFT JOIN worked USING (site_id, machine_id)
LEFT JOIN repaired USING (site_id, machine_id)
