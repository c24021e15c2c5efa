-- Contact rate per arm in the 24 hours after the challenger deployed, and the rollback flag.
WITH fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
),
p AS (SELECT split_salt AS salt, traffic_share AS share, deployed_at FROM model_registry WHERE status = 'challenger'),
x AS (
  SELECT CASE WHEN CAST(('0x' || substr(md5(salt || ':' || ProspectID), 1, 8)) AS UBIGINT) < share * 4294967296.0
              THEN 'challenger' ELSE 'champion' END AS arm, ContactedAgent
  FROM fc, p WHERE EventTime >= deployed_at AND EventTime < deployed_at + INTERVAL 24 HOUR
), g AS (
  SELECT arm, count(*) AS n_leads, count(ContactedAgent) AS n_labelled, count(*) FILTER (WHERE ContactedAgent = 1) AS n_contacted,
         CASE WHEN count(ContactedAgent) > 0 THEN count(*) FILTER (WHERE ContactedAgent = 1) / count(ContactedAgent) END AS conversion_rate
  FROM x GROUP BY arm
)
SELECT arm, CAST(n_leads AS BIGINT) AS n_leads, CAST(n_labelled AS BIGINT) AS n_labelled, CAST(n_contacted AS BIGINT) AS n_contacted,
       conversion_rate,
       coalesce((SELECT conversion_rate FROM g WHERE arm = 'challenger') < (SELECT conversion_rate FROM g WHERE arm = 'champion'), false) AS rollback
FROM g
