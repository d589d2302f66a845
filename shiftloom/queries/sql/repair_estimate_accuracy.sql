-- Ended down periods by the reason of their first event.
-- uses: machine_status_periods
WITH outages AS (
    SELECT reason, date_diff('second', valid_from, valid_to) / 60 AS length,
           if(isfinite(expected_repair_min) AND expected_repair_min > 0, expected_repair_min, NULL)
               AS estimate
    FROM machine_status_periods
    JOIN (SELECT DISTINCT seq, reason, expected_repair_min FROM machine_history) ON seq = first_seq
    WHERE status = 'down' AND valid_to IS NOT NULL
)
SELECT reason, count(*) AS repairs, sum(length) AS downtime_minutes,
       median(length) AS median_minutes, count(estimate) AS estimated,
       avg(abs(estimate - length)) AS mean_abs_error_minutes
FROM outages
GROUP BY reason
