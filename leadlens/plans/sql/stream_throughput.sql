-- Files, rows and distinct leads landing per hour of arrival.
SELECT date_trunc('hour', arrived_at) AS hour_start, CAST(count(DISTINCT arrival_file) AS BIGINT) AS n_files,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT LeadNumber) AS BIGINT) AS n_leads,
       count(*) / 3600.0 AS rows_per_second
FROM lead_arrivals GROUP BY 1
