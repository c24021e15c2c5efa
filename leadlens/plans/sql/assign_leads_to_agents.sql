WITH champion AS (SELECT model_version FROM model_registry WHERE status = 'champion'),
hot AS (
    SELECT DISTINCT score_id, ProspectID, LeadNumber, scored_at, probability[2] AS p_contact
    FROM score_log WHERE model_version IN (FROM champion) AND probability[2] > 0.7
),
current_hot AS (
    SELECT * FROM hot QUALIFY row_number() OVER (PARTITION BY ProspectID ORDER BY scored_at DESC, score_id DESC) = 1
),
first_copy AS (
    SELECT LeadNumber, City FROM lead_arrivals
    QUALIFY row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) = 1
),
dealt AS (
    SELECT h.*, coalesce(c.region, 'unknown') AS region,
        row_number() OVER (PARTITION BY coalesce(c.region, 'unknown') ORDER BY p_contact DESC, score_id) - 1 AS place
    FROM current_hot h LEFT JOIN first_copy f USING (LeadNumber) LEFT JOIN city_regions c USING (City)
)
SELECT ProspectID, LeadNumber, p_contact, region, (place % 10 + 1)::INTEGER AS agent, place // 10 + 1 AS queue_position FROM dealt
