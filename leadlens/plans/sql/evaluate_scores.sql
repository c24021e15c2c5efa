-- Confusion counts, rates and exact AUC per served model against first-copy labels.
WITH s AS (
  SELECT * FROM (
    SELECT model_version, LeadNumber, scored_at, probability[2] AS score,
           row_number() OVER (PARTITION BY model_version, LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log WHERE probability IS NOT NULL
  ) WHERE rn = 1
), fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
),
x AS (
  SELECT s.model_version, s.score, fc.ContactedAgent AS label
  FROM s JOIN fc ON fc.LeadNumber = s.LeadNumber WHERE fc.ContactedAgent IS NOT NULL
), c AS (
  SELECT model_version, count(*) AS n,
         count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn
  FROM x GROUP BY model_version
), g AS (
  SELECT model_version, score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE label <> 1) AS DOUBLE) AS neg
  FROM x GROUP BY model_version, score
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
), a AS (
  SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY model_version
)
SELECT c.model_version, CAST(n AS BIGINT) AS n_leads, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       (tp + tn) / n AS accuracy,
       coalesce((tp + fn) / n * CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0)
         + coalesce((tn + fp) / n * CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END, 0) AS weighted_precision,
       (tp + tn) / n AS weighted_recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS positive_precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS positive_recall,
       a.auc
FROM c LEFT JOIN a ON a.model_version = c.model_version
