-- Per ticket with chat messages: count, whether a human agent replied, and human replies joined and cut to 2000 characters.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM ticket_messages WHERE type = 'message'),
t AS (
  SELECT message_id, ticket_id, ts,
         CASE WHEN author = 'System' OR metadata.origin IS NOT NULL THEN 'automated'
              WHEN direction = 'in' THEN 'customer' ELSE 'human' END AS kind,
         regexp_replace(regexp_replace(regexp_replace(body, '<[^>]*>', ' ', 'g'), '[\s\pZ\x{85}\x{1C}-\x{1F}]+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM m
)
SELECT ticket_id, count(*) AS n_messages, bool_or(kind = 'human') AS human_replied,
       substr(string_agg(text, chr(10) ORDER BY ts, message_id) FILTER (WHERE kind = 'human'), 1, 2000) AS human_text
FROM t GROUP BY ticket_id
