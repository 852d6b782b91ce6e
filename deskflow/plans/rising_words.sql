WITH cur AS (
  SELECT ticket_id, arg_max(created_at, source_timestamp) AS created_at,
         max_by(coalesce(subject, ''), source_timestamp) AS subject
  FROM ticket_versions GROUP BY ticket_id
), asked AS (
  SELECT ticket_id, arg_min(regexp_replace(body, '<[^>]*>', ' ', 'g'), (ts, message_id)) AS body
  FROM ticket_messages
  WHERE type = 'message' AND author <> 'System' AND metadata.origin IS NULL AND direction = 'in'
  GROUP BY ticket_id
), tickets AS (
  SELECT ticket_id, CAST(date_trunc('week', timezone('Asia/Kolkata', created_at)) AS DATE) AS wk,
         list_distinct(regexp_extract_all(
           lower(regexp_replace(subject || ' ' || coalesce(body, ''), '&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);', ' ', 'g')),
           '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM cur LEFT JOIN asked USING (ticket_id)
), ended AS (
  SELECT * FROM tickets WHERE wk < date_trunc('week', timezone('Asia/Kolkata', TIMESTAMPTZ '2026-01-01 00:00:00+00'))
), sizes AS (
  SELECT wk, count(*) AS n FROM ended GROUP BY wk
), weeks AS (
  SELECT a.wk, any_value(a.n) AS n, sum(b.n) AS m
  FROM sizes a JOIN sizes b ON b.wk < a.wk AND b.wk >= a.wk - 28
  WHERE a.wk >= (SELECT min(wk) FROM sizes) + 28
  GROUP BY a.wk
), counts AS (
  SELECT wk, word, count(*) AS tickets FROM (SELECT wk, unnest(words) AS word FROM ended) GROUP BY wk, word
), compared AS (
  SELECT c.wk, c.word, any_value(c.tickets) AS tickets, any_value(w.n)::DOUBLE AS n, any_value(w.m)::DOUBLE AS m,
         coalesce(sum(b.tickets), 0) AS before
  FROM counts c JOIN weeks w ON w.wk = c.wk
  LEFT JOIN counts b ON b.word = c.word AND b.wk < c.wk AND b.wk >= c.wk - 28
  GROUP BY c.wk, c.word
), scored AS (
  SELECT wk, word, tickets, tickets / n AS share, before / m AS base_share, (tickets + before) / (n + m) AS p, n, m FROM compared
), risen AS (
  SELECT *, (share - base_share) / sqrt(p * (1 - p) * (1 / n + 1 / m)) AS score FROM scored WHERE share > base_share
)
SELECT wk, CAST(row_number() OVER (PARTITION BY wk ORDER BY score DESC, word) AS INTEGER) AS rank, word, tickets, share, base_share, score
FROM risen QUALIFY rank <= 20
