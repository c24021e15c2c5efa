-- Contact rate per champion score decile.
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
  SELECT s.score, fc.ContactedAgent AS label
  FROM s JOIN fc ON fc.LeadNumber = s.LeadNumber
  WHERE fc.ContactedAgent IS NOT NULL
    AND s.model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
)
SELECT CAST(least(floor(score * 10), 9) + 1 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n_leads,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_contacted,
       count(*) FILTER (WHERE label = 1) / count(*) AS conversion_rate, avg(score) AS mean_score
FROM x GROUP BY 1
