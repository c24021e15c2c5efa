-- Indicator slot of each row's category values in the fit vocabularies (null for null or unseen).
WITH r AS (
  SELECT * FROM lead_records WHERE ContactedAgent IS NOT NULL AND (TotalVisits IS NULL OR TotalVisits >= 0)
), fit AS (
  SELECT * FROM r WHERE substr(md5('42:' || ProspectID), 1, 8) < 'b3333333' AND substr(md5('fit:' || ProspectID), 1, 8) < 'cccccccc'
), vocab AS (
  SELECT column_name, value, count(*) AS n_fit,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS idx
  FROM (UNPIVOT (SELECT LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag FROM fit)
        ON LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag INTO NAME column_name VALUE value)
  GROUP BY column_name, value
),
width AS (SELECT column_name, count(*) AS k FROM vocab GROUP BY column_name),
src AS (
  SELECT ProspectID, LeadNumber,
         coalesce(COLUMNS(['LeadCaptureChannel', 'ReferralSource', 'LastAction', 'City', 'Country', 'LeadStatusTag']), chr(0))
  FROM r
), cells AS (
  SELECT ProspectID, LeadNumber, column_name, nullif(value, chr(0)) AS value FROM (
    UNPIVOT src ON LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag
    INTO NAME column_name VALUE value)
)
SELECT c.ProspectID, c.LeadNumber, c.column_name, CAST(w.k AS INTEGER) AS width, CAST(v.idx AS INTEGER) AS slot
FROM cells c JOIN width w ON w.column_name = c.column_name
LEFT JOIN vocab v ON v.column_name = c.column_name AND v.value = c.value
