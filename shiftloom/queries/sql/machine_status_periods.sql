-- Longest stretches of adjacent events with one status.
-- uses: machine_transitions
WITH numbered AS (
    SELECT *, count_if(status IS DISTINCT FROM prev_status)
                  OVER (PARTITION BY site_id, machine_id ORDER BY event_time, seq) AS period
    FROM machine_transitions
)
SELECT first(seq ORDER BY event_time, seq) AS first_seq, site_id, machine_id, status,
       min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY site_id, machine_id ORDER BY period) AS valid_to,
       count(*) AS reports
FROM numbered
GROUP BY site_id, machine_id, status, period
