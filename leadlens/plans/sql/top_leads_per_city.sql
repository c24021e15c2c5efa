-- The 5 best champion-scored leads of every city of the lead's first copy.
WITH s AS (
  SELECT * FROM (
    SELECT LeadNumber, probability[2] AS score,
           row_number() OVER (PARTITION BY LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log
    WHERE probability IS NOT NULL
      AND model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
  ) WHERE rn = 1
), fc AS (
  SELECT LeadNumber, City FROM (
    SELECT LeadNumber, City, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
), r AS (
  SELECT fc.City, s.LeadNumber, s.score,
         row_number() OVER (PARTITION BY fc.City ORDER BY s.score DESC, s.LeadNumber) AS rank
  FROM s LEFT JOIN fc ON fc.LeadNumber = s.LeadNumber
)
SELECT City, CAST(rank AS INTEGER) AS rank, LeadNumber, score FROM r WHERE rank <= 5
