-- Daily exact AUC per model over labelled leads, flagging days below 0.8.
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
  SELECT s.model_version, CAST(s.scored_at AS DATE) AS day, s.score, fc.ContactedAgent AS label
  FROM s JOIN fc ON fc.LeadNumber = s.LeadNumber WHERE fc.ContactedAgent IS NOT NULL
), g AS (
  SELECT model_version, day, score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE label <> 1) AS DOUBLE) AS neg
  FROM x GROUP BY model_version, day, score
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, day ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
), a AS (
  SELECT model_version, day, sum(pos) AS p, sum(neg) AS q,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY model_version, day
)
SELECT model_version, day, CAST(p + q AS BIGINT) AS n_leads, CAST(p AS BIGINT) AS n_contacted, auc,
       coalesce(auc < 0.8, false) AS alert
FROM a
