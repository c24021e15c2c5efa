-- Null counts of the modelling columns before and after the exploration cleaning.
WITH r AS (SELECT * FROM lead_records WHERE ContactedAgent IS NOT NULL),
n AS (SELECT count(*) AS n_rows FROM r),
b AS (
  SELECT 'ContactedAgent' AS column_name, count(*) FILTER (WHERE ContactedAgent IS NULL) AS nb, count(*) FILTER (WHERE ContactedAgent IS NULL) AS na FROM r
  UNION ALL SELECT 'TotalVisits', count(*) FILTER (WHERE TotalVisits IS NULL), count(*) FILTER (WHERE TotalVisits IS NULL) FROM r
  UNION ALL SELECT 'TotalBrowsingTime', count(*) FILTER (WHERE TotalBrowsingTime IS NULL), count(*) FILTER (WHERE TotalBrowsingTime IS NULL) FROM r
  UNION ALL SELECT 'AvgListingsViewedPerSession', count(*) FILTER (WHERE AvgListingsViewedPerSession IS NULL), count(*) FILTER (WHERE AvgListingsViewedPerSession IS NULL) FROM r
  UNION ALL SELECT 'LeadCaptureChannel', count(*) FILTER (WHERE LeadCaptureChannel IS NULL), count(*) FILTER (WHERE LeadCaptureChannel IS NULL) FROM r
  UNION ALL SELECT 'ReferralSource', count(*) FILTER (WHERE ReferralSource IS NULL), 0 FROM r
  UNION ALL SELECT 'LastAction', count(*) FILTER (WHERE LastAction IS NULL), NULL FROM r
  UNION ALL SELECT 'FinalEngagementAction', count(*) FILTER (WHERE FinalEngagementAction IS NULL), count(*) FILTER (WHERE FinalEngagementAction IS NULL) FROM r
  UNION ALL SELECT 'City', count(*) FILTER (WHERE City IS NULL), NULL FROM r
  UNION ALL SELECT 'Country', count(*) FILTER (WHERE Country IS NULL), NULL FROM r
  UNION ALL SELECT 'LeadStatusTag', count(*) FILTER (WHERE LeadStatusTag IS NULL), 0 FROM r
  UNION ALL SELECT 'ProspectID', count(*) FILTER (WHERE ProspectID IS NULL), count(*) FILTER (WHERE ProspectID IS NULL) FROM r
  UNION ALL SELECT 'LeadNumber', count(*) FILTER (WHERE LeadNumber IS NULL), count(*) FILTER (WHERE LeadNumber IS NULL) FROM r
)
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(nb AS BIGINT) AS n_null_before, CAST(na AS BIGINT) AS n_null_after
FROM b, n
