-- Each order's latest report.
SELECT site_id, order_id, status, priority
FROM workorder_history
QUALIFY row_number() OVER (PARTITION BY site_id, order_id ORDER BY event_time DESC, seq DESC) = 1
