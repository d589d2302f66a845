-- Each escalation with its order's first rush report of the next four hours.
SELECT e.seq, e.site_id, e.order_id, e.event_time AS escalated_at,
       min(w.event_time) AS confirmed_at,
       date_diff('second', e.event_time, confirmed_at) AS delay_seconds
FROM material_history e
LEFT JOIN (SELECT * FROM workorder_history WHERE priority = 'rush') w
    ON w.site_id = e.site_id AND w.order_id = e.order_id
       AND w.event_time BETWEEN e.event_time AND e.event_time + INTERVAL 240 MINUTES
WHERE e.event = 'rush_escalation'
GROUP BY e.seq, e.site_id, e.order_id, e.event_time
