-- Rows per split of the two-stage hash split, plus the unlabelled rows.
WITH tagged AS (
  SELECT CASE WHEN ContactedAgent IS NULL THEN 'unlabelled'
              WHEN coalesce(substr(md5('42:' || ProspectID), 1, 8) >= 'b3333333', true) THEN 'stream'
              WHEN substr(md5('fit:' || ProspectID), 1, 8) < 'cccccccc' THEN 'fit'
              ELSE 'validation' END AS split
  FROM lead_records
), totals AS (
  SELECT count(*) AS n_all, count(*) FILTER (WHERE split <> 'unlabelled') AS n_labelled FROM tagged
)
SELECT split, CAST(count(*) AS BIGINT) AS n_rows,
       CASE WHEN split = 'unlabelled' THEN count(*) / any_value(n_all) ELSE count(*) / any_value(n_labelled) END AS share
FROM tagged, totals
GROUP BY split
