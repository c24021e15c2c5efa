-- Each distinct served score with P(contact) and its priority tier.
SELECT DISTINCT score_id, LeadNumber, model_version, probability[2] AS score,
       CASE WHEN probability[2] > 0.7 THEN 'high' ELSE 'regular' END AS tier
FROM score_log
WHERE probability IS NOT NULL
