-- Each operator's latest report.
SELECT site_id, operator_id, shift, available, event_time
FROM operator_history
QUALIFY row_number() OVER (PARTITION BY site_id, operator_id ORDER BY event_time DESC, seq DESC) = 1
