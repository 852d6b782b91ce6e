-- The five oldest escalation mails per channel.
SELECT channel, ts, CAST(r AS INTEGER) AS rank FROM (
  SELECT channel, ts, row_number() OVER (PARTITION BY channel ORDER BY ts) AS r
  FROM (SELECT DISTINCT channel, ts FROM chat_messages WHERE bot_id = 'B0MAILBOT1' AND contains(text, 'Escalation received'))
) WHERE r <= 5
