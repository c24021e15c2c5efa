-- The 20 best champion-scored leads (earliest score per lead), ties to the smaller LeadNumber.
WITH s AS (
  SELECT * FROM (
    SELECT LeadNumber, ProspectID, probability[2] AS score,
           row_number() OVER (PARTITION BY LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log
    WHERE probability IS NOT NULL
      AND model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, LeadNumber) AS INTEGER) AS rank, LeadNumber, ProspectID, score
FROM s
ORDER BY score DESC, LeadNumber
LIMIT 20
