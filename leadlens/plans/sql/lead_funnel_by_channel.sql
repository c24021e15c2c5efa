-- Per capture channel and week: captured, champion-scored, high-priority, labelled and contacted leads.
WITH fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn FROM lead_arrivals
  ) WHERE rn = 1
), s AS (
  SELECT * FROM (
    SELECT LeadNumber, probability[2] AS score,
           row_number() OVER (PARTITION BY model_version, LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log
    WHERE probability IS NOT NULL
      AND model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
  ) WHERE rn = 1
)
SELECT fc.LeadCaptureChannel AS channel, CAST(date_trunc('week', fc.EventTime) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS n_leads, CAST(count(s.score) AS BIGINT) AS n_scored,
       CAST(count(*) FILTER (WHERE s.score > 0.7) AS BIGINT) AS n_high,
       CAST(count(fc.ContactedAgent) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE fc.ContactedAgent = 1) AS BIGINT) AS n_contacted,
       CASE WHEN count(fc.ContactedAgent) > 0 THEN count(*) FILTER (WHERE fc.ContactedAgent = 1) / count(fc.ContactedAgent) END
         AS contact_rate
FROM fc LEFT JOIN s ON s.LeadNumber = fc.LeadNumber
GROUP BY 1, 2
