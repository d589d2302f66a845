-- Orders that are rush in only one feed.
-- uses: _latest_order_reports
WITH escalations AS (
    SELECT site_id, order_id, max(event_time) AS escalated_at
    FROM material_history
    WHERE event = 'rush_escalation'
    GROUP BY ALL
)
SELECT site_id, order_id,
       CASE WHEN status IS NULL THEN 'unknown_order'
            WHEN escalated_at IS NOT NULL AND priority != 'rush' THEN 'not_applied'
            WHEN escalated_at IS NULL AND priority = 'rush' THEN 'not_escalated' END AS finding,
       escalated_at, status, priority
FROM _latest_order_reports
FULL JOIN escalations USING (site_id, order_id)
WHERE finding IS NOT NULL
