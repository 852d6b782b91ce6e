-- One thread per local day of SOS tag events: the count and the opening event.
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM ticket_events
  WHERE action = 'tag_added' AND json_valid(new_value) AND json_type(new_value) = 'VARCHAR' AND json_extract_string(new_value, '$') = 'prod-sos'
)
SELECT CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS day, count(*) AS alerts, arg_min(event_id, (created_at, event_id)) AS first_event_id
FROM e GROUP BY 1
