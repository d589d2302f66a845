-- The rows of all five history tables in one shape.
SELECT 'machine' AS feed, seq, site_id, machine_id AS entity_id, event_time, ingested_at
FROM machine_history
UNION ALL
SELECT 'workorder', seq, site_id, order_id, event_time, ingested_at FROM workorder_history
UNION ALL
SELECT 'material', seq, site_id, order_id, event_time, ingested_at FROM material_history
UNION ALL
SELECT 'operator', seq, site_id, operator_id, event_time, ingested_at FROM operator_history
UNION ALL
SELECT 'schedule', seq, site_id, order_id, solved_at, ingested_at FROM schedule_history
