-- Orders by latest status.
-- uses: _latest_order_reports
SELECT site_id, status, regexp_replace(status, '_', ' ') AS status_label, count(*) AS cnt
FROM _latest_order_reports
GROUP BY ALL
