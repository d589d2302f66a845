-- The AUC of each predictor from the rank sum of its scored breakdowns.
-- uses: machine_runs
WITH grouped AS (
    SELECT 'type' AS predictor, [type] AS alike, * FROM machine_runs
    UNION ALL
    SELECT 'machine', [site_id::VARCHAR, machine_id], * FROM machine_runs
), scored AS (
    SELECT predictor, ended_in_breakdown = 1 AS broke,
           sum(ended_in_breakdown) OVER earlier / count(*) OVER earlier AS score
    FROM grouped
    WINDOW earlier AS (PARTITION BY predictor, alike ORDER BY ended_at::DATE
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY score IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY predictor ORDER BY score)
                  + (count(*) OVER (PARTITION BY predictor, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT predictor, count(score) AS scored_runs, count(*) FILTER (broke) AS breakdowns,
       (sum(mid_rank) FILTER (broke) - breakdowns * (breakdowns + 1) / 2)
           / nullif(breakdowns * (scored_runs - breakdowns), 0) AS auc
FROM (VALUES ('type'), ('machine')) predictors (predictor)
LEFT JOIN ranked USING (predictor)
GROUP BY predictor
