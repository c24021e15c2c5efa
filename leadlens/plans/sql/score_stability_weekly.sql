-- Weekly population stability index of champion scores (10 bins, add-one smoothed) against the first week.
WITH s AS (
  SELECT * FROM (
    SELECT scored_at, probability[2] AS score,
           row_number() OVER (PARTITION BY model_version, LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log
    WHERE probability IS NOT NULL
      AND model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
  ) WHERE rn = 1
), b AS (
  SELECT CAST(date_trunc('week', scored_at) AS DATE) AS week_start, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin
  FROM s
), c AS (SELECT week_start, bin, count(*) AS c FROM b GROUP BY 1, 2),
w AS (SELECT week_start, sum(c) AS n FROM c GROUP BY 1),
r AS (SELECT bin, c AS c_ref FROM c WHERE week_start = (SELECT min(week_start) FROM w)),
rn AS (SELECT sum(c_ref) AS n_ref FROM r),
f AS (SELECT week_start, n, UNNEST(range(0, 10)) AS bin FROM w),
x AS (
  SELECT f.week_start, f.n, (coalesce(c.c, 0) + 1.0) / (f.n + 10) AS p, (coalesce(r.c_ref, 0) + 1.0) / (rn.n_ref + 10) AS q
  FROM f LEFT JOIN c ON c.week_start = f.week_start AND c.bin = f.bin LEFT JOIN r ON r.bin = f.bin, rn
)
SELECT week_start, CAST(any_value(n) AS BIGINT) AS n_scores, sum((p - q) * ln(p / q)) AS psi FROM x GROUP BY week_start
