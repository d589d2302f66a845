-- However the events arrive, the live table ends as the batch result.
-- uses: machine_runs
SELECT * FROM machine_runs
