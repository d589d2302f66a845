-- Open orders with their real due date, or one a day after the site's now.
-- uses: _latest_order_reports, latest_due_dates, reference_now
SELECT site_id, order_id, status, priority,
       coalesce(due_date::TIMESTAMP, n.reference_now + INTERVAL 24 HOURS) AS due_at,
       due_date IS NOT NULL AS has_real_due_date
FROM _latest_order_reports
JOIN reference_now n USING (site_id)
LEFT JOIN latest_due_dates USING (site_id, order_id)
WHERE status IN ('queued', 'in_progress')
