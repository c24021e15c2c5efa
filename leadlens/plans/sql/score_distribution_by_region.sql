-- Champion score distribution per region of the lead's first-copy city.
WITH s AS (
  SELECT * FROM (
    SELECT model_version, LeadNumber, ProspectID, scored_at, score_id, probability[2] AS score,
           row_number() OVER (PARTITION BY model_version, LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log WHERE probability IS NOT NULL
  ) WHERE rn = 1
), fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
), x AS (
  SELECT s.LeadNumber, s.score, coalesce(cr.region, 'unknown') AS region
  FROM s LEFT JOIN fc ON fc.LeadNumber = s.LeadNumber LEFT JOIN city_regions cr ON cr.City = fc.City
  WHERE s.model_version IN (SELECT model_version FROM model_registry WHERE status = 'champion')
)
SELECT region, CAST(count(*) AS BIGINT) AS n_leads, avg(score) AS mean_score, stddev_samp(score) AS stddev_score,
       quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75
FROM x GROUP BY region
