-- Current active launch-partner bookings starting within 60 minutes after 2025-12-01 00:00 UTC.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY created_at DESC, start_time DESC) AS r FROM bookings) WHERE r = 1
), d AS (
  SELECT uri, start_time, CAST(floor((epoch_us(start_time) - epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00')) / 60000000.0) AS BIGINT) AS mins_to_start
  FROM cur WHERE status = 'active' AND event_type = 'launch-partner-call' AND start_time > TIMESTAMPTZ '2025-12-01 00:00:00+00'
)
SELECT * FROM d WHERE mins_to_start BETWEEN 0 AND 60
