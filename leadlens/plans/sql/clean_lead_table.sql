-- Exploration cleaning of labelled rows: fill status and referral gaps, drop geography and last action.
SELECT ContactedAgent, TotalVisits, TotalBrowsingTime, AvgListingsViewedPerSession, LeadCaptureChannel,
       coalesce(ReferralSource, 'Unknown') AS ReferralSource, FinalEngagementAction,
       coalesce(LeadStatusTag, 'No Status') AS LeadStatusTag, ProspectID, LeadNumber
FROM lead_records
WHERE ContactedAgent IS NOT NULL
