-- Ten equal-width bins per numeric column between its min and max, empty bins included.
WITH v AS (
  SELECT 'TotalVisits' AS column_name, CAST(TotalVisits AS DOUBLE) AS x FROM lead_records WHERE TotalVisits IS NOT NULL
  UNION ALL SELECT 'TotalBrowsingTime', CAST(TotalBrowsingTime AS DOUBLE) FROM lead_records WHERE TotalBrowsingTime IS NOT NULL
  UNION ALL SELECT 'AvgListingsViewedPerSession', AvgListingsViewedPerSession FROM lead_records WHERE AvgListingsViewedPerSession IS NOT NULL
), r AS (
  SELECT column_name, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v GROUP BY column_name
), b AS (
  SELECT v.column_name,
         CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 10) END AS bin
  FROM v JOIN r USING (column_name)
), c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin),
frame AS (
  SELECT column_name, lo, hi, w, UNNEST(range(1, CASE WHEN lo = hi THEN 2 ELSE 11 END)) AS bin FROM r
)
SELECT f.column_name, CAST(f.bin AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (f.bin - 1) * w END AS lower,
       CASE WHEN lo = hi THEN hi ELSE lo + f.bin * w END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM frame f LEFT JOIN c ON c.column_name = f.column_name AND c.bin = f.bin
