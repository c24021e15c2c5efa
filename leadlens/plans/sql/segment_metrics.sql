-- Champion quality per value of four segment columns of the lead's first copy.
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
  SELECT s.score, fc.ContactedAgent AS label, fc.LeadCaptureChannel, fc.ReferralSource, fc.City, fc.Country
  FROM s JOIN fc ON fc.LeadNumber = s.LeadNumber
  WHERE fc.ContactedAgent IS NOT NULL
    AND s.model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
), l AS (
  SELECT 'LeadCaptureChannel' AS segment_column, LeadCaptureChannel AS segment_value, score, label FROM x
  UNION ALL SELECT 'ReferralSource', ReferralSource, score, label FROM x
  UNION ALL SELECT 'City', City, score, label FROM x
  UNION ALL SELECT 'Country', Country, score, label FROM x
), c AS (
  SELECT segment_column, segment_value, count(*) AS n,
         count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn
  FROM l GROUP BY segment_column, segment_value
), g AS (
  SELECT segment_column, segment_value, score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE label <> 1) AS DOUBLE) AS neg
  FROM l GROUP BY segment_column, segment_value, score
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY segment_column, segment_value ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
), a AS (
  SELECT segment_column, segment_value,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY segment_column, segment_value
)
SELECT c.segment_column, c.segment_value, CAST(n AS BIGINT) AS n_leads, CAST(tp + fn AS BIGINT) AS n_contacted,
       (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS positive_precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS positive_recall,
       a.auc
FROM c LEFT JOIN a ON a.segment_column = c.segment_column AND a.segment_value IS NOT DISTINCT FROM c.segment_value
