-- The totals of each plan, numbered in time order.
SELECT site_id, solved_at, sum(tardy_minutes)::BIGINT AS total_tardy, count(*) AS orders_in_batch,
       '#' || row_number() OVER (PARTITION BY site_id ORDER BY solved_at) AS batch_label
FROM schedule_history
GROUP BY site_id, solved_at
