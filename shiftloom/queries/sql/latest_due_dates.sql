-- Each order's latest material event that carries a due date.
SELECT site_id, order_id, due_date, event_time AS announced_at
FROM material_history
WHERE due_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, order_id ORDER BY event_time DESC, seq DESC) = 1
