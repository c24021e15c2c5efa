-- Mean predicted against actual contact rate per model and capture week.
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
  SELECT s.model_version, CAST(date_trunc('week', fc.EventTime) AS DATE) AS week_start, s.score, fc.ContactedAgent AS label
  FROM s JOIN fc ON fc.LeadNumber = s.LeadNumber WHERE fc.ContactedAgent IS NOT NULL
)
SELECT model_version, week_start, CAST(count(*) AS BIGINT) AS n_leads, avg(score) AS mean_predicted,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS actual_rate,
       avg(score) - avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS gap
FROM x GROUP BY model_version, week_start
