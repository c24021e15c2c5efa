-- How often the last action equals the final engagement action.
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE LastAction = FinalEngagementAction) AS BIGINT) AS n_equal,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE LastAction = FinalEngagementAction) / count(*) END AS share
FROM lead_records
