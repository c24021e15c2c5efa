-- Frequency tables of four columns, null as a value.
SELECT 'Country' AS column_name, Country AS value, CAST(count(*) AS BIGINT) AS n_rows FROM lead_records GROUP BY Country
UNION ALL SELECT 'City', City, CAST(count(*) AS BIGINT) FROM lead_records GROUP BY City
UNION ALL SELECT 'LeadStatusTag', LeadStatusTag, CAST(count(*) AS BIGINT) FROM lead_records GROUP BY LeadStatusTag
UNION ALL SELECT 'ReferralSource', ReferralSource, CAST(count(*) AS BIGINT) FROM lead_records GROUP BY ReferralSource
