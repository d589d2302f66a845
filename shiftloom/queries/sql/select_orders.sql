-- Each site's 30 most urgent open orders.
-- uses: current_orders, reference_now
SELECT site_id, order_id,
       row_number() OVER (PARTITION BY site_id ORDER BY priority != 'rush', due_at, order_id)::INT
           AS order_rank,
       priority, if(priority = 'rush', 3, 1) AS weight, due_at, has_real_due_date,
       least(greatest(date_diff('second', n.reference_now, due_at), 0) // 60, 600)::INT
           AS due_minutes
FROM current_orders
JOIN reference_now n USING (site_id)
QUALIFY order_rank <= 30
