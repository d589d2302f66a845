-- Each site's 25 newest schedule rows.
SELECT site_id,
       row_number() OVER (
           PARTITION BY site_id ORDER BY solved_at DESC, order_id, machine_id, seq)::INT
           AS recency_rank,
       order_id, machine_id, end_minutes, tardy_minutes, tardy_minutes > 0 AS is_tardy,
       triggered_by, trigger_detail, solved_at
FROM schedule_history
QUALIFY recency_rank <= 25
