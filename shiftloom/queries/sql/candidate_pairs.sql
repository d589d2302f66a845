-- Selected orders by the available machines of their site.
-- uses: select_orders, machine_job_minutes
SELECT site_id, order_id, machine_id, job_minutes, weight, due_minutes,
       greatest(job_minutes - due_minutes, 0) AS least_tardy_minutes
FROM select_orders
JOIN machine_job_minutes USING (site_id)
WHERE status != 'down'
