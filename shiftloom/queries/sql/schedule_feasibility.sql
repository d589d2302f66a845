-- Each site's machines, selected orders and slots.
-- uses: reference_now, machine_list, select_orders, slot_grid
SELECT site_id, count(status) AS machines_known,
       count(*) FILTER (status != 'down') AS machines_available,
       count(order_id) AS orders_selected, count(*) FILTER (has_real_due_date) AS real_due_orders,
       count(slot_no) AS slots,
       CASE WHEN orders_selected = 0 OR machines_known = 0 THEN 'empty'
            WHEN machines_available = 0 THEN 'no_machines'
            WHEN slots < orders_selected THEN 'infeasible'
            ELSE 'scheduled' END AS outcome
FROM (FROM reference_now
      UNION ALL BY NAME FROM machine_list
      UNION ALL BY NAME FROM select_orders
      UNION ALL BY NAME FROM slot_grid)
GROUP BY site_id
