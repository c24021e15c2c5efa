-- The stream split of labelled leads, exactly as stored: what the CSV round trip must return.
SELECT ContactedAgent, TotalVisits, TotalBrowsingTime, AvgListingsViewedPerSession, LeadCaptureChannel, ReferralSource,
       LastAction, FinalEngagementAction, City, Country, LeadStatusTag, ProspectID, LeadNumber
FROM lead_records
WHERE ContactedAgent IS NOT NULL AND NOT (substr(md5('42:' || ProspectID), 1, 8) < 'b3333333')
