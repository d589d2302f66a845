-- Delay and disorder per feed and day of storing.
-- uses: _all_events
WITH measured AS (
    SELECT *, date_diff('second', event_time, ingested_at) AS delay,
           max(event_time) OVER (PARTITION BY feed, site_id, entity_id ORDER BY seq) AS newest
    FROM (SELECT DISTINCT * FROM _all_events)
)
SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS row_count,
       sum(delay)::BIGINT AS total_lag_seconds, max(delay) AS max_lag_seconds,
       count(*) FILTER (delay < 0) AS future_rows,
       count(*) FILTER (newest > event_time) AS out_of_order_rows
FROM measured
GROUP BY ALL
