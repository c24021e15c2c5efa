-- Quartiles, whiskers and outliers of browsing time per label.
WITH r AS (
  SELECT ContactedAgent AS label, CAST(TotalBrowsingTime AS DOUBLE) AS x
  FROM lead_records WHERE ContactedAgent IS NOT NULL AND TotalBrowsingTime IS NOT NULL
), q AS (
  SELECT label, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM r GROUP BY label
)
SELECT q.label, CAST(any_value(n) AS BIGINT) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM r JOIN q ON r.label = q.label
GROUP BY q.label
