-- Arm of each arrived lead by the challenger's salt and share.
WITH fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
),
p AS (SELECT split_salt AS salt, traffic_share AS share FROM model_registry WHERE status = 'challenger')
SELECT LeadNumber, ProspectID,
       CASE WHEN CAST(('0x' || substr(md5(salt || ':' || ProspectID), 1, 8)) AS UBIGINT) < share * 4294967296.0
            THEN 'challenger' ELSE 'champion' END AS arm
FROM fc, p
