-- Null counts and rates of the modelling columns and rows failing validation, per arrived file.
WITH f AS (
  SELECT arrival_file, count(*) AS n_rows,
         count(*) FILTER (WHERE coalesce(TotalVisits < 0 OR TotalBrowsingTime < 0 OR AvgListingsViewedPerSession < 0
                                         OR (ContactedAgent IS NOT NULL AND ContactedAgent NOT IN (0, 1)), false)) AS n_invalid,
         count(*) - count(ContactedAgent) AS ContactedAgent, count(*) - count(TotalVisits) AS TotalVisits,
         count(*) - count(TotalBrowsingTime) AS TotalBrowsingTime,
         count(*) - count(AvgListingsViewedPerSession) AS AvgListingsViewedPerSession,
         count(*) - count(LeadCaptureChannel) AS LeadCaptureChannel, count(*) - count(ReferralSource) AS ReferralSource,
         count(*) - count(LastAction) AS LastAction, count(*) - count(FinalEngagementAction) AS FinalEngagementAction,
         count(*) - count(City) AS City, count(*) - count(Country) AS Country, count(*) - count(LeadStatusTag) AS LeadStatusTag
  FROM lead_arrivals GROUP BY arrival_file
)
SELECT arrival_file, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       n_null / n_rows AS null_rate, CAST(n_invalid AS BIGINT) AS n_invalid
FROM (UNPIVOT f ON ContactedAgent, TotalVisits, TotalBrowsingTime, AvgListingsViewedPerSession, LeadCaptureChannel,
                   ReferralSource, LastAction, FinalEngagementAction, City, Country, LeadStatusTag
      INTO NAME column_name VALUE n_null)
