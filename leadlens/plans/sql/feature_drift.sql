-- Weekly add-one smoothed KL divergence of each model input in arriving leads from the training leads.
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LeadNumber) AS rn FROM lead_records) WHERE rn = 1
), fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
),
cur AS (SELECT *, CAST(date_trunc('week', EventTime) AS DATE) AS week_start FROM fc),
bl AS (
  SELECT 'TotalVisits' AS feature, CASE WHEN TotalVisits IS NULL THEN 'null' WHEN TotalVisits < 0 THEN 'negative' WHEN TotalVisits >= 300 THEN '300' WHEN TotalVisits >= 200 THEN '200' WHEN TotalVisits >= 150 THEN '150' WHEN TotalVisits >= 100 THEN '100' WHEN TotalVisits >= 75 THEN '75' WHEN TotalVisits >= 50 THEN '50' WHEN TotalVisits >= 20 THEN '20' WHEN TotalVisits >= 10 THEN '10' WHEN TotalVisits >= 0 THEN '0' END AS bin FROM base
  UNION ALL SELECT 'TotalBrowsingTime' AS feature, CASE WHEN TotalBrowsingTime IS NULL THEN 'null' WHEN TotalBrowsingTime < 0 THEN 'negative' WHEN TotalBrowsingTime >= 1000 THEN '1000' WHEN TotalBrowsingTime >= 600 THEN '600' WHEN TotalBrowsingTime >= 300 THEN '300' WHEN TotalBrowsingTime >= 100 THEN '100' WHEN TotalBrowsingTime >= 0 THEN '0' END AS bin FROM base
  UNION ALL SELECT 'AvgListingsViewedPerSession' AS feature, CASE WHEN AvgListingsViewedPerSession IS NULL THEN 'null' WHEN AvgListingsViewedPerSession < 0 THEN 'negative' WHEN AvgListingsViewedPerSession >= 8 THEN '8' WHEN AvgListingsViewedPerSession >= 4 THEN '4' WHEN AvgListingsViewedPerSession >= 2 THEN '2' WHEN AvgListingsViewedPerSession >= 1 THEN '1' WHEN AvgListingsViewedPerSession >= 0 THEN '0' END AS bin FROM base
  UNION ALL SELECT 'LeadCaptureChannel' AS feature, coalesce(CAST(LeadCaptureChannel AS VARCHAR), 'null') AS bin FROM base
  UNION ALL SELECT 'ReferralSource' AS feature, coalesce(CAST(ReferralSource AS VARCHAR), 'null') AS bin FROM base
  UNION ALL SELECT 'LastAction' AS feature, coalesce(CAST(LastAction AS VARCHAR), 'null') AS bin FROM base
  UNION ALL SELECT 'City' AS feature, coalesce(CAST(City AS VARCHAR), 'null') AS bin FROM base
  UNION ALL SELECT 'Country' AS feature, coalesce(CAST(Country AS VARCHAR), 'null') AS bin FROM base
  UNION ALL SELECT 'LeadStatusTag' AS feature, coalesce(CAST(LeadStatusTag AS VARCHAR), 'null') AS bin FROM base
), cl AS (
  SELECT week_start, 'TotalVisits' AS feature, CASE WHEN TotalVisits IS NULL THEN 'null' WHEN TotalVisits < 0 THEN 'negative' WHEN TotalVisits >= 300 THEN '300' WHEN TotalVisits >= 200 THEN '200' WHEN TotalVisits >= 150 THEN '150' WHEN TotalVisits >= 100 THEN '100' WHEN TotalVisits >= 75 THEN '75' WHEN TotalVisits >= 50 THEN '50' WHEN TotalVisits >= 20 THEN '20' WHEN TotalVisits >= 10 THEN '10' WHEN TotalVisits >= 0 THEN '0' END AS bin FROM cur
  UNION ALL SELECT week_start, 'TotalBrowsingTime' AS feature, CASE WHEN TotalBrowsingTime IS NULL THEN 'null' WHEN TotalBrowsingTime < 0 THEN 'negative' WHEN TotalBrowsingTime >= 1000 THEN '1000' WHEN TotalBrowsingTime >= 600 THEN '600' WHEN TotalBrowsingTime >= 300 THEN '300' WHEN TotalBrowsingTime >= 100 THEN '100' WHEN TotalBrowsingTime >= 0 THEN '0' END AS bin FROM cur
  UNION ALL SELECT week_start, 'AvgListingsViewedPerSession' AS feature, CASE WHEN AvgListingsViewedPerSession IS NULL THEN 'null' WHEN AvgListingsViewedPerSession < 0 THEN 'negative' WHEN AvgListingsViewedPerSession >= 8 THEN '8' WHEN AvgListingsViewedPerSession >= 4 THEN '4' WHEN AvgListingsViewedPerSession >= 2 THEN '2' WHEN AvgListingsViewedPerSession >= 1 THEN '1' WHEN AvgListingsViewedPerSession >= 0 THEN '0' END AS bin FROM cur
  UNION ALL SELECT week_start, 'LeadCaptureChannel' AS feature, coalesce(CAST(LeadCaptureChannel AS VARCHAR), 'null') AS bin FROM cur
  UNION ALL SELECT week_start, 'ReferralSource' AS feature, coalesce(CAST(ReferralSource AS VARCHAR), 'null') AS bin FROM cur
  UNION ALL SELECT week_start, 'LastAction' AS feature, coalesce(CAST(LastAction AS VARCHAR), 'null') AS bin FROM cur
  UNION ALL SELECT week_start, 'City' AS feature, coalesce(CAST(City AS VARCHAR), 'null') AS bin FROM cur
  UNION ALL SELECT week_start, 'Country' AS feature, coalesce(CAST(Country AS VARCHAR), 'null') AS bin FROM cur
  UNION ALL SELECT week_start, 'LeadStatusTag' AS feature, coalesce(CAST(LeadStatusTag AS VARCHAR), 'null') AS bin FROM cur
), q AS (SELECT feature, bin, count(*) AS qn FROM bl GROUP BY feature, bin),
nb AS (SELECT count(*) AS n_base FROM base),
p AS (SELECT week_start, feature, bin, count(*) AS pn FROM cl GROUP BY week_start, feature, bin),
wk AS (SELECT DISTINCT week_start, feature FROM p),
u AS (
  SELECT coalesce(p.week_start, b.week_start) AS week_start, coalesce(p.feature, b.feature) AS feature,
         coalesce(p.bin, b.bin) AS bin, coalesce(p.pn, 0) AS pn, coalesce(b.qn, 0) AS qn
  FROM p FULL OUTER JOIN (SELECT wk.week_start, q.* FROM wk JOIN q USING (feature)) b
    ON p.week_start = b.week_start AND p.feature = b.feature AND p.bin = b.bin
), sz AS (SELECT week_start, feature, count(*) AS k, sum(pn) AS n_current FROM u GROUP BY week_start, feature),
kl AS (
  SELECT u.week_start, u.feature, any_value(sz.n_current) AS n_current,
         sum(((pn + 1.0) / (sz.n_current + sz.k)) * ln(((pn + 1.0) / (sz.n_current + sz.k)) / ((qn + 1.0) / (nb.n_base + sz.k)))) AS kl
  FROM u JOIN sz USING (week_start, feature), nb
  GROUP BY u.week_start, u.feature
)
SELECT week_start, feature, CAST(n_current AS BIGINT) AS n_current, kl, kl > 0.1 AS alert FROM kl
