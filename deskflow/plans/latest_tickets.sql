-- Newest version of each ticket: greatest source_timestamp.
SELECT ticket_id, num, email, subject, status, level, tags, team_id, chat_link, assigned_agent_id,
       live_production, weekly_visitors, is_mobile, created_at, source_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn FROM ticket_versions)
WHERE rn = 1
