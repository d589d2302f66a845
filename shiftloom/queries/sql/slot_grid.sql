-- The multiples of each available machine's job minutes up to the horizon.
-- uses: machine_job_minutes
SELECT site_id, machine_id, slot_no, (slot_no - 1) * job_minutes AS start_minutes,
       slot_no * job_minutes AS end_minutes,
       row_number() OVER (PARTITION BY site_id ORDER BY end_minutes, machine_id) AS slot_rank
FROM (SELECT *, unnest(generate_series(1, 600 // job_minutes))::INT AS slot_no
      FROM machine_job_minutes
      WHERE status != 'down')
