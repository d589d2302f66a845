-- One row per plan and order.
SELECT site_id, solved_at, order_id, machine_id, end_minutes, tardy_minutes,
       solved_at + to_minutes(end_minutes) AS planned_end_at
FROM schedule_history
QUALIFY row_number() OVER (PARTITION BY site_id, solved_at, order_id ORDER BY seq DESC) = 1
