-- Seconds from a file's arrival to each of its scores: percentiles and maximum per model and day.
WITH d AS (SELECT DISTINCT * FROM score_log),
f AS (SELECT arrival_file, min(arrived_at) AS t FROM lead_arrivals GROUP BY arrival_file),
x AS (
  SELECT d.model_version, CAST(d.scored_at AS DATE) AS day,
         CAST(epoch_us(d.scored_at) - epoch_us(f.t) AS DOUBLE) / 1e6 AS latency
  FROM d JOIN f ON f.arrival_file = d.arrival_file
)
SELECT model_version, day, CAST(count(*) AS BIGINT) AS n, quantile_cont(latency, 0.5) AS p50,
       quantile_cont(latency, 0.95) AS p95, quantile_cont(latency, 0.99) AS p99, max(latency) AS max_latency
FROM x GROUP BY model_version, day
