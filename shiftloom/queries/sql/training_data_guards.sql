-- Each site's runs and breakdowns against the least that training needs.
-- uses: machine_runs
SELECT site_id, count(seq) AS runs, count(*) FILTER (ended_in_breakdown = 1) AS breakdowns,
       count(DISTINCT ended_in_breakdown)::INT AS label_classes,
       runs < 10 AS too_few_runs, breakdowns < 5 AS too_few_breakdowns
FROM (SELECT DISTINCT site_id FROM machine_history)
LEFT JOIN machine_runs USING (site_id)
GROUP BY site_id
