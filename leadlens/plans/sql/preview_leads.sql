-- The first 5 training-side labelled rows by LeadNumber.
SELECT ContactedAgent, TotalVisits, TotalBrowsingTime, AvgListingsViewedPerSession, LeadCaptureChannel,
       ReferralSource, LastAction, FinalEngagementAction, City, Country, LeadStatusTag, ProspectID, LeadNumber
FROM lead_records
WHERE ContactedAgent IS NOT NULL AND substr(md5('42:' || ProspectID), 1, 8) < 'b3333333'
ORDER BY LeadNumber
LIMIT 5
