-- Job id and issue text from the first invitee's answers of each current booking.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY created_at DESC, start_time DESC) AS r FROM bookings) WHERE r = 1
), qa AS (
  SELECT uri, coalesce(invitees[1].questions_and_answers, []) AS qas FROM cur
)
SELECT uri,
  regexp_replace(list_filter(qas, lambda x: contains(lower(coalesce(x.question, '')), 'job')
     AND regexp_replace(coalesce(x.answer, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '')[1].answer,
     '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS job_id,
  regexp_replace(list_filter(qas, lambda x: (contains(lower(coalesce(x.question, '')), 'issue') OR contains(lower(coalesce(x.question, '')), 'describe'))
     AND regexp_replace(coalesce(x.answer, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '')[1].answer,
     '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS issue
FROM qa
