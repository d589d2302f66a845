-- Every distinct machine event with the one before it.
SELECT seq, site_id, machine_id, status, event_time,
       lag(event_time) OVER in_order AS prev_time,
       lag(status) OVER in_order AS prev_status,
       lag(type) OVER in_order AS prev_type,
       CASE WHEN prev_status IS NOT NULL THEN [prev_status, status] IN (
           ['idle', 'running'], ['running', 'idle'], ['running', 'down'], ['down', 'idle']
       ) END AS in_cycle
FROM (SELECT DISTINCT * FROM machine_history)
WINDOW in_order AS (PARTITION BY site_id, machine_id ORDER BY event_time, seq)
