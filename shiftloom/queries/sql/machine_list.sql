-- Each machine's latest status and latest known type.
WITH machines AS (
    SELECT site_id, machine_id, last(status ORDER BY event_time, seq) AS status,
           last(type ORDER BY event_time, seq) FILTER (type IS NOT NULL) AS type
    FROM machine_history
    GROUP BY ALL
)
SELECT *, regexp_replace(machine_id, 'M-', '') AS machine_label,
       if(type != '', type, 'unknown type') AS type_label
FROM machines
