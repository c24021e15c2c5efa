-- Category values spelled in more than one way once case and surrounding blanks are ignored.
WITH long AS (
  SELECT 'Country' AS column_name, Country AS value FROM lead_records
  UNION ALL SELECT 'City', City FROM lead_records
  UNION ALL SELECT 'LeadStatusTag', LeadStatusTag FROM lead_records
  UNION ALL SELECT 'ReferralSource', ReferralSource FROM lead_records
  UNION ALL SELECT 'LastAction', LastAction FROM lead_records
  UNION ALL SELECT 'LeadCaptureChannel', LeadCaptureChannel FROM lead_records
), sp AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, lower(trim(value)) AS normalised, CAST(count(*) AS BIGINT) AS n_spellings,
       CAST(sum(n) AS BIGINT) AS n_rows, list_sort(list(value)) AS spellings
FROM sp GROUP BY column_name, lower(trim(value))
HAVING count(*) > 1
