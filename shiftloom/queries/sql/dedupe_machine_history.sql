-- The first delivery of each machine event.
SELECT *, count(*) OVER (PARTITION BY site_id, machine_id, event_time, status) AS deliveries
FROM machine_history
QUALIFY row_number() OVER (PARTITION BY site_id, machine_id, event_time, status ORDER BY seq) = 1
