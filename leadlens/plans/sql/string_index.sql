-- Frequency-ordered vocabulary of each category column over the fit rows.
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
)
SELECT column_name, value, CAST(n_fit AS BIGINT) AS n_fit, CAST(idx AS INTEGER) AS idx FROM vocab
