-- Rows whose last action equals the final engagement action exactly.
SELECT ProspectID, LeadNumber, LastAction, FinalEngagementAction
FROM lead_records
WHERE LastAction = FinalEngagementAction
