-- Mean duration and breakdown rate per type.
-- uses: machine_runs
SELECT type, count(*) AS runs, sum(ended_in_breakdown)::BIGINT AS breakdowns,
       avg(duration_minutes) AS mean_minutes, avg(ended_in_breakdown) AS breakdown_rate
FROM machine_runs
GROUP BY type
