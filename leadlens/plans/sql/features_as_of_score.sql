WITH known AS (
    SELECT * FROM lead_arrivals QUALIFY row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) = 1
),
scores AS (SELECT DISTINCT score_id, ProspectID, scored_at FROM score_log),
found AS (
    SELECT s.score_id, s.ProspectID, s.scored_at, k.LeadNumber, k.TotalVisits, k.TotalBrowsingTime, k.AvgListingsViewedPerSession,
        k.LeadCaptureChannel, k.ReferralSource, k.LastAction, k.City, k.Country, k.LeadStatusTag,
        count(k.LeadNumber) OVER (PARTITION BY s.score_id) AS n_leads,
        row_number() OVER (PARTITION BY s.score_id ORDER BY k.EventTime DESC, k.LeadNumber DESC) AS place
    FROM scores s LEFT JOIN known k ON k.ProspectID = s.ProspectID AND k.arrived_at <= s.scored_at
)
SELECT score_id, ProspectID, scored_at, n_leads, LeadNumber AS current_lead, TotalVisits, TotalBrowsingTime, AvgListingsViewedPerSession,
    LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag
FROM found WHERE place = 1
