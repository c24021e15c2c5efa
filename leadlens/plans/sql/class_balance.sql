-- Rows per label value with the share of all rows and of labelled rows.
WITH t AS (SELECT count(*) AS n_all, count(ContactedAgent) AS n_lab FROM lead_records)
SELECT ContactedAgent AS label, CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / any_value(n_all) AS share,
       CASE WHEN ContactedAgent IS NOT NULL THEN count(*) / any_value(n_lab) END AS labelled_share
FROM lead_records, t
GROUP BY ContactedAgent
