-- The down periods that cover each event time, at their most per site and day.
-- uses: machine_status_periods
WITH levels AS (
    SELECT i.site_id, event_time, count(machine_id) AS down
    FROM (SELECT DISTINCT site_id, event_time FROM machine_history) i
    LEFT JOIN (SELECT * FROM machine_status_periods WHERE status = 'down') p
        ON p.site_id = i.site_id AND valid_from <= event_time
           AND event_time < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT site_id, event_time::DATE AS event_date, max(down) AS peak_down,
       first(event_time ORDER BY down DESC, event_time) AS peak_at
FROM levels
GROUP BY ALL
