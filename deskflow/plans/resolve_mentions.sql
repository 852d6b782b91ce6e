-- Chat mention per escalator address: chat id, else first name, else the address, else a placeholder.
WITH e AS (SELECT DISTINCT actor_email FROM ticket_events WHERE action = 'escalated'),
ag AS (
  SELECT DISTINCT ON (agent_email) * FROM (
    SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS agent_email, first_name, chat_user_id FROM agents)
)
SELECT e.actor_email,
       coalesce(CASE WHEN regexp_replace(coalesce(ag.chat_user_id, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN '<@' || ag.chat_user_id || '>' END,
                ag.first_name, e.actor_email, 'someone') AS mention
FROM e LEFT JOIN ag ON ag.agent_email = lower(regexp_replace(e.actor_email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'))
