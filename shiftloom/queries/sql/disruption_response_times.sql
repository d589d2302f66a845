-- Each disruption's wait for its site's next plan.
-- uses: classify_disruptions
SELECT triggered_by, seq, d.site_id, event_time, solved_at AS next_solved_at,
       date_diff('second', event_time, solved_at) AS wait_seconds
FROM classify_disruptions d
ASOF LEFT JOIN (SELECT DISTINCT site_id, solved_at FROM schedule_history) p
    ON d.site_id = p.site_id AND event_time <= solved_at
