-- Prospects with two or more distinct leads among the arrivals.
SELECT ProspectID, CAST(count(DISTINCT LeadNumber) AS BIGINT) AS n_leads, CAST(count(DISTINCT arrival_file) AS BIGINT) AS n_files,
       min(EventTime) AS first_event, max(EventTime) AS last_event,
       ProspectID IN (SELECT ProspectID FROM lead_records) AS in_training
FROM lead_arrivals
GROUP BY ProspectID
HAVING count(DISTINCT LeadNumber) >= 2
