-- Chat-type messages labelled automated / customer / human with tag-free text and a 220-character preview.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM ticket_messages WHERE type = 'message'),
t AS (
  SELECT message_id, ticket_id, ts,
         CASE WHEN author = 'System' OR metadata.origin IS NOT NULL THEN 'automated'
              WHEN direction = 'in' THEN 'customer' ELSE 'human' END AS kind,
         regexp_replace(regexp_replace(regexp_replace(body, '<[^>]*>', ' ', 'g'), '[\s\pZ\x{85}\x{1C}-\x{1F}]+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM m
)
SELECT message_id, ticket_id, ts, kind, text, substr(text, 1, 220) AS preview FROM t
