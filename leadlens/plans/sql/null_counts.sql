-- Nulls in every column of the raw lead table.
WITH c AS (SELECT count(COLUMNS(*)) FROM lead_records),
     n AS (SELECT count(*) AS n_rows FROM lead_records)
SELECT column_name, CAST(n_rows - nn AS BIGINT) AS n_null, CAST(n_rows AS BIGINT) AS n_rows
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE nn), n
