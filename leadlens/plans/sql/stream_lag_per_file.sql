-- Per arrived file: capture-time bounds, lag of its oldest lead and rows more than a day late.
SELECT arrival_file, min(arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS n_rows,
       min(EventTime) AS min_event, max(EventTime) AS max_event,
       CAST(epoch_us(min(arrived_at)) - epoch_us(min(EventTime)) AS DOUBLE) / 1e6 AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(EventTime) > 86400000000) AS BIGINT) AS n_late
FROM lead_arrivals GROUP BY arrival_file
