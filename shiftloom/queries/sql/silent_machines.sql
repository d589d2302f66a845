-- Machines that are not down and have been silent for over a shift.
-- uses: reference_now
SELECT site_id, machine_id, last(status ORDER BY event_time, seq) AS status,
       max(event_time) AS last_event_time,
       date_diff('second', last_event_time, n.reference_now) // 60 AS silent_minutes
FROM machine_history h
JOIN reference_now n USING (site_id)
GROUP BY site_id, machine_id, n.reference_now
HAVING last(h.status ORDER BY event_time, seq) != 'down'
   AND date_diff('second', last_event_time, n.reference_now) > 480 * 60
