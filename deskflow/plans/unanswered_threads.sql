-- Top-level mail-bot messages whose thread carries none of the reply signatures.
WITH c AS (SELECT DISTINCT * FROM chat_messages),
signed AS (
  SELECT DISTINCT channel, coalesce(thread_ts, ts) AS ts FROM c
  WHERE contains(text, '*1. Executive Summary*') OR contains(text, 'customer email not found')
     OR contains(text, 'already has an active thread') OR contains(text, 'no matching account or tickets found')
)
SELECT DISTINCT p.channel, p.ts FROM c p
WHERE p.bot_id = 'B0MAILBOT1' AND (p.thread_ts IS NULL OR p.thread_ts = p.ts)
  AND NOT EXISTS (SELECT 1 FROM signed s WHERE s.channel = p.channel AND s.ts = p.ts)
