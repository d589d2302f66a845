-- Breakdowns and rush escalations.
SELECT 'machine_breakdown' AS triggered_by, seq, site_id,
       if(machine_id = '', 'unknown', machine_id) AS detail, event_time
FROM machine_history
WHERE status = 'down'
UNION
SELECT 'rush_order', seq, site_id, if(order_id = '', 'unknown', order_id), event_time
FROM material_history
WHERE event = 'rush_escalation'
