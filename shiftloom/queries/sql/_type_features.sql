-- The types with a completed run, numbered from 0.
-- uses: machine_runs
SELECT type, (row_number() OVER (ORDER BY type) - 1)::INT AS feature_index
FROM machine_runs
WHERE type IS NOT NULL
GROUP BY type
