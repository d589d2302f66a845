-- Each breakdown in the four hour-long windows that cover it.
SELECT site_id, window_start, count(DISTINCT seq) AS breakdowns,
       count(DISTINCT machine_id) AS machines
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM machine_history
      WHERE status = 'down')
GROUP BY ALL
