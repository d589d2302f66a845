-- Each machine's indicator among those of training.
-- uses: machine_list, _type_features
SELECT site_id, machine_id, type, (SELECT count(*)::INT FROM _type_features) AS feature_count,
       feature_index, type IS NOT NULL AND feature_index IS NULL AS is_unseen
FROM machine_list
LEFT JOIN _type_features USING (type)
