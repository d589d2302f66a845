-- All open orders in the earliest slots, with every machine offering one slot per order.
-- uses: current_orders, reference_now, machine_job_minutes
WITH ranked AS (
    SELECT site_id, order_id,
           row_number() OVER (PARTITION BY site_id ORDER BY priority != 'rush', due_at, order_id)
               AS order_rank,
           greatest(date_diff('second', n.reference_now, due_at), 0) // 60 AS due_minutes
    FROM current_orders
    JOIN reference_now n USING (site_id)
), slots AS (
    SELECT site_id, machine_id, r.order_rank * job_minutes AS end_minutes,
           row_number() OVER (PARTITION BY site_id ORDER BY end_minutes, machine_id) AS order_rank
    FROM machine_job_minutes
    JOIN ranked r USING (site_id)
    WHERE status != 'down'
)
SELECT site_id, order_id, order_rank, due_minutes, machine_id, end_minutes,
       if(end_minutes IS NULL, NULL, greatest(end_minutes - due_minutes, 0)) AS tardy_minutes
FROM ranked
LEFT JOIN slots USING (site_id, order_rank)
