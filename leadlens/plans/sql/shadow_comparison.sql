-- Daily agreement between champion and shadow on the leads both scored (day of the shadow score).
WITH s AS (
  SELECT * FROM (
    SELECT model_version, LeadNumber, ProspectID, scored_at, score_id, probability[2] AS score,
           row_number() OVER (PARTITION BY model_version, LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log WHERE probability IS NOT NULL
  ) WHERE rn = 1
),
a AS (SELECT LeadNumber, score AS pa FROM s WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'champion')),
b AS (SELECT LeadNumber, score AS pb, scored_at FROM s WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'shadow'))
SELECT CAST(b.scored_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_common,
       CAST(count(*) FILTER (WHERE (pa > 0.5) <> (pb > 0.5)) AS BIGINT) AS n_disagree,
       avg(pb - pa) AS mean_diff,
       CAST(count(*) FILTER (WHERE pa > 0.7) AS BIGINT) AS n_high_champion,
       CAST(count(*) FILTER (WHERE pb > 0.7) AS BIGINT) AS n_high_shadow
FROM a JOIN b USING (LeadNumber)
GROUP BY 1
