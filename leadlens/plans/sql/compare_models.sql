-- Champion against challenger on the leads both scored.
WITH s AS (
  SELECT * FROM (
    SELECT model_version, LeadNumber, ProspectID, scored_at, score_id, probability[2] AS score,
           row_number() OVER (PARTITION BY model_version, LeadNumber ORDER BY scored_at, score_id) AS rn
    FROM score_log WHERE probability IS NOT NULL
  ) WHERE rn = 1
), fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadNumber ORDER BY arrived_at, arrival_file) AS rn
    FROM lead_arrivals
  ) WHERE rn = 1
),
a AS (SELECT LeadNumber, score AS pa FROM s WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'champion')),
b AS (SELECT LeadNumber, score AS pb FROM s WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'challenger')),
p AS (SELECT a.LeadNumber, pa, pb, fc.ContactedAgent AS label FROM a JOIN b USING (LeadNumber) LEFT JOIN fc USING (LeadNumber)),
l AS (SELECT 'a' AS side, pa AS score, label FROM p WHERE label IS NOT NULL
      UNION ALL SELECT 'b', pb, label FROM p WHERE label IS NOT NULL),
g AS (SELECT side, score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
             CAST(count(*) FILTER (WHERE label <> 1) AS DOUBLE) AS neg FROM l GROUP BY side, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY side ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
au AS (SELECT side, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
       FROM cum GROUP BY side),
st AS (SELECT count(*) AS n_common, count(*) FILTER (WHERE (pa > 0.5) <> (pb > 0.5)) AS n_disagree,
              avg(abs(pb - pa)) AS mean_abs_diff, count(*) FILTER (WHERE label IS NOT NULL) AS n_labelled FROM p)
SELECT (SELECT model_version FROM model_registry WHERE status = 'champion') AS champion,
       (SELECT model_version FROM model_registry WHERE status = 'challenger') AS challenger,
       CAST(n_common AS BIGINT) AS n_common,
       CASE WHEN n_common > 0 THEN CAST(n_disagree AS BIGINT) END AS n_disagree,
       mean_abs_diff,
       CASE WHEN n_common > 0 THEN CAST(n_labelled AS BIGINT) END AS n_labelled,
       (SELECT auc FROM au WHERE side = 'a') AS champion_auc,
       (SELECT auc FROM au WHERE side = 'b') AS challenger_auc
FROM st
