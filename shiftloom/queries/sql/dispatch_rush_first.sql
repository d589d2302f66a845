-- The k-th order in the k-th slot, at sites with a slot for every order.
-- uses: select_orders, slot_grid
SELECT o.site_id, order_id, order_rank, weight, due_minutes, machine_id, start_minutes, end_minutes,
       greatest(end_minutes - due_minutes, 0) AS tardy_minutes
FROM select_orders o
LEFT JOIN slot_grid s ON s.site_id = o.site_id AND slot_rank = order_rank
QUALIFY bool_and(slot_rank IS NOT NULL) OVER (PARTITION BY o.site_id)
