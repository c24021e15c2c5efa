-- Every distinct emitted score with P(contact), the stored prediction and a tier.
SELECT DISTINCT score_id, ProspectID, LeadNumber, model_version, scored_at, probability[2] AS p_contact, prediction,
       CASE WHEN probability[2] > 0.7 THEN 'high' WHEN probability[2] <= 0.7 THEN 'regular' END AS priority
FROM score_log
