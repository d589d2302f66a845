-- The cooldown, one firing after another.
-- uses: classify_disruptions
WITH RECURSIVE firings AS (
    SELECT site_id, min(event_time) AS fired_at FROM classify_disruptions GROUP BY site_id
    UNION ALL
    SELECT site_id, greatest(fired_at + INTERVAL 15 SECONDS, min(event_time))
    FROM firings
    JOIN classify_disruptions USING (site_id)
    WHERE event_time > fired_at
    GROUP BY site_id, fired_at
), covered AS (
    SELECT d.site_id, fired_at, count(*) AS disruptions,
           last(d ORDER BY event_time, triggered_by, seq) AS cause
    FROM classify_disruptions d
    ASOF JOIN firings f ON d.site_id = f.site_id AND event_time <= fired_at
    GROUP BY ALL
)
SELECT site_id, fired_at, disruptions, cause.triggered_by,
       cause.detail || if(disruptions > 1,
                          format(' (+{} more disruption(s) during cooldown)', disruptions - 1), '')
           AS trigger_detail
FROM covered
