-- Each day's runs against the mean of their type on earlier days.
-- uses: machine_runs
WITH predicted AS (
    SELECT type, ended_at::DATE AS event_date, duration_minutes,
           count(*) OVER earlier AS training_runs,
           avg(duration_minutes) OVER earlier AS predicted_minutes
    FROM machine_runs
    WINDOW earlier AS (PARTITION BY type ORDER BY ended_at::DATE
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT type, event_date, training_runs, count(*) AS test_runs, predicted_minutes,
       avg(abs(predicted_minutes - duration_minutes)) AS mae_minutes
FROM predicted
GROUP BY ALL
