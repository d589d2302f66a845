-- Each day's rows on either side of the retention cutoff.
-- uses: _all_events, reference_now
WITH judged AS (
    SELECT *, event_time < (SELECT max(n.reference_now) FROM reference_now n) - INTERVAL 90 DAYS
                  AS is_expired
    FROM _all_events
)
SELECT feed, event_time::DATE AS event_date, count(*) FILTER (is_expired IS NOT TRUE) AS rows_kept,
       count(*) FILTER (is_expired) AS rows_dropped
FROM judged
GROUP BY ALL
