-- Machines by latest status.
-- uses: machine_list
SELECT site_id, status, count(*) AS cnt
FROM machine_list
GROUP BY ALL
