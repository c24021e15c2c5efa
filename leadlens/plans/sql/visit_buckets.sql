-- Imputed visits of every labelled row and their bucket; negative counts are invalid.
WITH r AS (
  SELECT * FROM lead_records WHERE ContactedAgent IS NOT NULL AND (TotalVisits IS NULL OR TotalVisits >= 0)
), fit AS (
  SELECT * FROM r WHERE substr(md5('42:' || ProspectID), 1, 8) < 'b3333333' AND substr(md5('fit:' || ProspectID), 1, 8) < 'cccccccc'
),
m AS (SELECT CAST(trunc(avg(TotalVisits)) AS BIGINT) AS v FROM fit),
x AS (SELECT ProspectID, LeadNumber, coalesce(TotalVisits, m.v) AS TotalVisits FROM lead_records, m WHERE ContactedAgent IS NOT NULL)
SELECT ProspectID, LeadNumber, TotalVisits,
       CASE WHEN TotalVisits < 0 THEN NULL WHEN TotalVisits >= 300 THEN 8.0 WHEN TotalVisits >= 200 THEN 7.0
            WHEN TotalVisits >= 150 THEN 6.0 WHEN TotalVisits >= 100 THEN 5.0 WHEN TotalVisits >= 75 THEN 4.0
            WHEN TotalVisits >= 50 THEN 3.0 WHEN TotalVisits >= 20 THEN 2.0 WHEN TotalVisits >= 10 THEN 1.0 ELSE 0.0 END AS bucket,
       TotalVisits >= 0 AS valid
FROM x
