-- High-priority rate per region relative to the highest region's rate.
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
),
g AS (SELECT region, count(*) AS n_leads, count(*) FILTER (WHERE score > 0.7) AS n_high,
             count(*) FILTER (WHERE score > 0.7) / count(*) AS high_rate FROM x GROUP BY region)
SELECT region, CAST(n_leads AS BIGINT) AS n_leads, CAST(n_high AS BIGINT) AS n_high, high_rate,
       CASE WHEN max(high_rate) OVER () > 0 THEN high_rate / max(high_rate) OVER () END AS impact_ratio
FROM g
