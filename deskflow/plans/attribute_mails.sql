-- Customer of each forwarded escalation mail: the first external address on a From: line, else the first
-- external address anywhere; ambiguous when only the second rule applies and several external addresses appear.
WITH m AS (
  SELECT DISTINCT channel, ts, text FROM chat_messages WHERE bot_id = 'B0MAILBOT1' AND contains(text, 'Escalation received')
), a AS (
  SELECT channel, ts,
         list_transform(regexp_extract_all(text, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+'), lambda x: lower(x)) AS addrs,
         flatten(list_transform(regexp_extract_all(text, '(?im)From:[^\n]*'),
                                lambda l: list_transform(regexp_extract_all(l, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+'), lambda x: lower(x)))) AS from_addrs
  FROM m
), e AS (
  SELECT channel, ts,
         list_filter(from_addrs, lambda x: NOT (split_part(x, '@', 2) = 'team.example.com' OR ends_with(split_part(x, '@', 2), '.team.example.com'))) AS ext_from,
         list_filter(addrs, lambda x: NOT (split_part(x, '@', 2) = 'team.example.com' OR ends_with(split_part(x, '@', 2), '.team.example.com'))) AS ext_all
  FROM a
)
SELECT channel, ts, coalesce(ext_from[1], ext_all[1]) AS customer,
       len(ext_from) = 0 AND len(list_distinct(ext_all)) > 1 AS ambiguous
FROM e
