-- Category values of arriving leads that the training leads never had.
WITH known AS (
  SELECT DISTINCT column_name, value FROM (
    UNPIVOT (SELECT LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag FROM lead_records)
    ON LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag INTO NAME column_name VALUE value)
), arr AS (
  SELECT * FROM (
    UNPIVOT (SELECT LeadNumber, EventTime, LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag FROM lead_arrivals)
    ON LeadCaptureChannel, ReferralSource, LastAction, City, Country, LeadStatusTag INTO NAME column_name VALUE value)
), unseen AS (
  SELECT arr.* FROM arr ANTI JOIN known ON known.column_name = arr.column_name AND known.value = arr.value
)
SELECT column_name, value, CAST(count(DISTINCT LeadNumber) AS BIGINT) AS n_leads, min(EventTime) AS first_event
FROM unseen GROUP BY column_name, value
