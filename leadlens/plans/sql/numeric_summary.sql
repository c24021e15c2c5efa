-- Count, mean, sample standard deviation, min and max of the numeric columns.
SELECT 'TotalVisits' AS column_name, CAST(count(TotalVisits) AS BIGINT) AS n, avg(TotalVisits) AS mean,
       stddev_samp(TotalVisits) AS stddev, CAST(min(TotalVisits) AS DOUBLE) AS min_value, CAST(max(TotalVisits) AS DOUBLE) AS max_value
FROM lead_records
UNION ALL
SELECT 'TotalBrowsingTime', CAST(count(TotalBrowsingTime) AS BIGINT), avg(TotalBrowsingTime), stddev_samp(TotalBrowsingTime),
       CAST(min(TotalBrowsingTime) AS DOUBLE), CAST(max(TotalBrowsingTime) AS DOUBLE)
FROM lead_records
UNION ALL
SELECT 'AvgListingsViewedPerSession', CAST(count(AvgListingsViewedPerSession) AS BIGINT), avg(AvgListingsViewedPerSession),
       stddev_samp(AvgListingsViewedPerSession), min(AvgListingsViewedPerSession), max(AvgListingsViewedPerSession)
FROM lead_records
