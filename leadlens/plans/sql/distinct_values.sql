-- Distinct stored values of the two action columns, null included.
SELECT DISTINCT 'LastAction' AS column_name, LastAction AS value FROM lead_records
UNION ALL
SELECT DISTINCT 'FinalEngagementAction', FinalEngagementAction FROM lead_records
