-- Each site's newest event in the three plant feeds.
SELECT site_id, max(event_time) AS reference_now
FROM (FROM machine_history
      UNION ALL BY NAME FROM workorder_history
      UNION ALL BY NAME FROM material_history)
GROUP BY site_id
