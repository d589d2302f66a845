-- Orders with a due date, by whether their first completion met it.
-- uses: _latest_order_reports, latest_due_dates, order_lead_times
SELECT site_id, priority = 'rush' AS is_rush,
       count(*) FILTER (completed_at <= due_date) AS on_time_orders,
       count(*) FILTER (completed_at > due_date) AS late_orders,
       count(*) FILTER (completed_at IS NULL) AS unfinished_orders,
       sum(greatest(date_diff('second', due_date, completed_at), 0) // 60)::BIGINT AS tardy_minutes
FROM _latest_order_reports
JOIN latest_due_dates USING (site_id, order_id)
JOIN order_lead_times USING (site_id, order_id)
GROUP BY ALL
