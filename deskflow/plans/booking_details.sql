-- Per current booking: first host, first invitee, join link, rounded duration and internal flag.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY created_at DESC, start_time DESC) AS r FROM bookings) WHERE r = 1
)
SELECT uri, event_memberships[1].user_email AS host_email, event_memberships[1].user_name AS host_name,
       invitees[1].email AS invitee_email, invitees[1].name AS invitee_name, location.join_url AS join_url,
       CAST(round((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS BIGINT) AS duration_min,
       coalesce(ends_with(lower(invitees[1].email), '@team.example.com'), false) AS internal
FROM cur
