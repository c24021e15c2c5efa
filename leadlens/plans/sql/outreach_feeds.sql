WITH champion AS (SELECT model_version FROM model_registry WHERE status = 'champion'),
hot AS (
    SELECT ProspectID, LeadNumber, probability[2] AS p_contact
    FROM score_log WHERE model_version IN (FROM champion) AND probability[2] > 0.7
    QUALIFY row_number() OVER (PARTITION BY ProspectID ORDER BY scored_at DESC, score_id DESC) = 1
),
opted AS (
    SELECT ProspectID, coalesce(bool_or(lower(trim(OptOutCall)) = 'yes'), false) AS no_call,
        coalesce(bool_or(lower(trim(OptOutEmail)) = 'yes'), false) AS no_email
    FROM lead_records GROUP BY ProspectID
)
SELECT ProspectID, LeadNumber, p_contact, NOT coalesce(no_call, false) AS may_call, NOT coalesce(no_email, false) AS may_email
FROM hot LEFT JOIN opted USING (ProspectID)
