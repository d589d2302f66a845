-- Orders and rush orders by latest status.
-- uses: _latest_order_reports
SELECT site_id, status, count(*) AS cnt, count(*) FILTER (priority = 'rush') AS rush_cnt
FROM _latest_order_reports
GROUP BY ALL
