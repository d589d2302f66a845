-- Each run's indicator and labels.
-- uses: machine_runs, _type_features
SELECT seq, (SELECT count(*)::INT FROM _type_features) AS feature_count, feature_index,
       'type_' || type AS feature_name, duration_minutes, ended_in_breakdown
FROM machine_runs
LEFT JOIN _type_features USING (type)
