-- Per raw column: rows, nulls, distinct values, the most frequent value (ties to the smaller) and the longest text.
WITH src AS (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM lead_records),
long AS (
  SELECT column_name, nullif(value, chr(0)) AS value FROM (UNPIVOT src ON COLUMNS(*) INTO NAME column_name VALUE value)
), vc AS (
  SELECT column_name, value, count(*) AS cnt,
         CASE WHEN column_name IN ('LeadNumber', 'ContactedAgent', 'TotalVisits', 'TotalBrowsingTime',
                                   'AvgListingsViewedPerSession', 'Asymmetric_Activity_Score', 'Asymmetric_Profile_Score')
              THEN TRY_CAST(value AS DOUBLE) END AS num
  FROM long GROUP BY column_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, num, value) AS rk FROM vc WHERE value IS NOT NULL
), g AS (
  SELECT column_name, sum(cnt) AS n_rows, coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0) AS n_null,
         count(*) FILTER (WHERE value IS NOT NULL) AS n_distinct,
         max(length(value)) FILTER (WHERE value IS NOT NULL AND num IS NULL
                                    AND column_name NOT IN ('LeadNumber', 'ContactedAgent', 'TotalVisits', 'TotalBrowsingTime',
                                                            'AvgListingsViewedPerSession', 'Asymmetric_Activity_Score',
                                                            'Asymmetric_Profile_Score')) AS max_length
  FROM vc GROUP BY column_name
)
SELECT g.column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null, CAST(n_distinct AS BIGINT) AS n_distinct,
       t.value AS top_value, CAST(coalesce(t.cnt, 0) AS BIGINT) AS top_count, CAST(max_length AS INTEGER) AS max_length
FROM g LEFT JOIN ranked t ON t.column_name = g.column_name AND t.rk = 1
