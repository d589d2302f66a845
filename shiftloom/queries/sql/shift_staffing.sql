-- Operators by their last report of each day.
WITH last_reports AS (
    SELECT *, event_time::DATE AS event_date
    FROM operator_history
    QUALIFY row_number() OVER (
        PARTITION BY site_id, operator_id, event_date ORDER BY event_time DESC, seq DESC) = 1
)
SELECT site_id, event_date, shift, count(*) AS operators,
       count(*) FILTER (available) AS available_operators,
       avg((NOT available)::INT) AS absence_rate
FROM last_reports
GROUP BY ALL
