-- Status spans cut at midnight and summed per machine and day.
WITH spans AS (
    SELECT site_id, machine_id, status, event_time AS since,
           coalesce(lead(event_time) OVER in_order,
                    max(event_time) OVER (PARTITION BY site_id)) AS until
    FROM machine_history
    WINDOW in_order AS (PARTITION BY site_id, machine_id ORDER BY event_time, seq)
), days AS (
    SELECT *, unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS midnight
    FROM spans
), held AS (
    SELECT *, date_diff('second', greatest(since, midnight),
                        least(until, midnight + INTERVAL 1 DAY)) AS length
    FROM days
)
SELECT site_id, machine_id, midnight::DATE AS event_date,
       sum(if(status = 'running', length, 0))::BIGINT AS running_seconds,
       sum(if(status = 'idle', length, 0))::BIGINT AS idle_seconds,
       sum(if(status = 'down', length, 0))::BIGINT AS down_seconds,
       sum(if(status NOT IN ('running', 'idle', 'down'), length, 0))::BIGINT AS other_seconds,
       running_seconds / sum(length) AS utilization
FROM held
WHERE length > 0
GROUP BY site_id, machine_id, midnight
