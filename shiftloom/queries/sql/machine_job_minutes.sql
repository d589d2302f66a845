-- Each machine's mean run time plus its changeover.
-- uses: machine_list, machine_runs, run_stats_by_type
SELECT site_id, machine_id, status, type,
       coalesce(mean_minutes, overall_minutes, 0) AS run_minutes,
       CASE type WHEN 'Press' THEN 20 WHEN 'Assembly' THEN 10 WHEN 'Paint' THEN 25 ELSE 15 END
           AS changeover_minutes,
       greatest(round_even(run_minutes + changeover_minutes, 0), 1)::INT AS job_minutes
FROM (SELECT *, (SELECT avg(duration_minutes) FROM machine_runs) AS overall_minutes
      FROM machine_list)
LEFT JOIN run_stats_by_type USING (type)
