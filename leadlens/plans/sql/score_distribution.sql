-- Count, mean, sample standard deviation and continuous percentiles of P(contact) per model.
WITH d AS (SELECT DISTINCT score_id, model_version, probability[2] AS score FROM score_log WHERE probability IS NOT NULL)
SELECT model_version, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean, stddev_samp(score) AS stddev,
       quantile_cont(score, 0.05) AS p05, quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
       quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.95) AS p95
FROM d GROUP BY model_version
