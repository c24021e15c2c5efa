-- Split of each labelled row by keyed hashes of its prospect id.
SELECT ProspectID, LeadNumber,
       CASE WHEN substr(md5('42:' || ProspectID), 1, 8) >= 'b3333333' THEN 'stream'
            WHEN substr(md5('fit:' || ProspectID), 1, 8) < 'cccccccc' THEN 'fit'
            ELSE 'validation' END AS split
FROM lead_records
WHERE ContactedAgent IS NOT NULL
