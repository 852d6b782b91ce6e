-- Relative change of each weekly KPI cell against the week before over the dense report grid (weeks 1..7, newest
-- first), rounded half-even to 3 decimals, marked good, bad or neutral by the metric's direction. The weekly KPIs
-- are computed as in weekly_kpis.sql.
WITH k AS (
  WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                   FROM ticket_versions) WHERE rn = 1
  ), acc AS (
    SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email, max(ltv_usd) AS ltv
    FROM accounts WHERE ltv_usd IS NOT NULL GROUP BY 1
  ), seg AS (
    SELECT * FROM (
      SELECT c.ticket_id, c.created_at,
             CASE WHEN a.ltv >= 10000 THEN 'A' WHEN a.ltv >= 5000 THEN 'B' WHEN a.ltv >= 1000 THEN 'C' WHEN a.ltv >= 300 THEN 'D' END AS cohort,
             CASE upper(regexp_replace(c.level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'))
               WHEN 'L1' THEN 'L1' WHEN 'L2' THEN CASE WHEN coalesce(c.is_mobile, false) THEN 'Expo' ELSE 'L2' END END AS tier
      FROM cur c JOIN acc a ON a.email = lower(regexp_replace(c.email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')))
    WHERE cohort IS NOT NULL AND tier IS NOT NULL
  ), ev AS (
    SELECT DISTINCT ON (event_id) event_id, ticket_id, action, old_value, created_at,
           CASE WHEN json_valid(new_value) AND json_type(new_value) = 'VARCHAR' THEN json_extract_string(new_value, '$') END AS v
    FROM ticket_events
  ), cls AS (
    SELECT ticket_id, ts,
           CASE WHEN author = 'System' OR metadata.origin IS NOT NULL THEN 'automated' WHEN direction = 'in' THEN 'customer' ELSE 'human' END AS kind
    FROM ticket_messages WHERE type = 'message'
  ), firsts AS (
    SELECT ticket_id, min(ts) FILTER (WHERE kind = 'human') AS first_human, min(ts) FILTER (WHERE kind = 'automated') AS first_auto
    FROM cls GROUP BY ticket_id
  ), esc AS (
    SELECT ticket_id, min(created_at) AS esc_at FROM ev WHERE action = 'escalated' GROUP BY ticket_id
  ), hu_after AS (
    SELECT e.ticket_id, min(m.ts) AS hu FROM esc e JOIN cls m ON m.ticket_id = e.ticket_id AND m.kind = 'human' AND m.ts >= e.esc_at
    GROUP BY e.ticket_id
  ), facts AS (
    SELECT s.ticket_id, s.created_at AS at, 'created' AS kind,
           (epoch_us(f.first_human) - epoch_us(s.created_at)) / 60000000.0 AS frt,
           (epoch_us(f.first_auto) - epoch_us(s.created_at)) / 60000000.0 AS ow,
           (epoch_us(h.hu) - epoch_us(e.esc_at)) / 60000000.0 AS hufrt, NULL::BOOLEAN AS good
    FROM seg s LEFT JOIN firsts f USING (ticket_id) LEFT JOIN esc e USING (ticket_id) LEFT JOIN hu_after h USING (ticket_id)
    UNION ALL
    SELECT ticket_id, created_at, 'closed', NULL, NULL, NULL, NULL FROM ev WHERE action = 'status_changed' AND v = 'CLOSED'
    UNION ALL
    SELECT ticket_id, created_at, 'reopen', NULL, NULL, NULL, NULL FROM ev
    WHERE action = 'status_changed' AND old_value = '"CLOSED"' AND v IS NOT NULL AND v <> 'CLOSED'
    UNION ALL
    SELECT ticket_id, created_at, 'csat', NULL, NULL, NULL, v = 'good' FROM ev
    WHERE action = 'csat_rated' AND ticket_id IN (SELECT ticket_id FROM cls WHERE kind = 'human')
  ), wf AS (
    SELECT f.*, s.cohort, s.tier, CAST(date_trunc('week', timezone('Asia/Kolkata', f.at)) AS DATE) AS wk
    FROM facts f JOIN seg s USING (ticket_id)
  ), agg AS (
    SELECT cohort, tier, wk, grouping(cohort) AS g_cohort, grouping(tier) AS g_tier,
           count(*) FILTER (WHERE kind = 'created') AS incoming,
           count(DISTINCT ticket_id) FILTER (WHERE kind = 'closed') AS closed,
           quantile_cont(frt, 0.75) AS frt_p75, quantile_cont(ow, 0.75) AS ow_p75, quantile_cont(hufrt, 0.75) AS hufrt_p75,
           count(*) FILTER (WHERE kind = 'csat') AS csat_n_hu, count(*) FILTER (WHERE kind = 'csat' AND good) AS csat_good,
           count(*) FILTER (WHERE kind = 'reopen') AS reopen_n
    FROM wf WHERE wk BETWEEN DATE '2025-11-03' AND DATE '2025-12-22'
    GROUP BY GROUPING SETS ((cohort, tier, wk), (cohort, wk), (tier, wk), (wk))
  )
  SELECT CASE WHEN g_cohort = 1 THEN 'ALL' ELSE cohort END AS cohort, CASE WHEN g_tier = 1 THEN 'TOTAL' ELSE tier END AS tier, wk,
         incoming, closed, frt_p75, ow_p75, hufrt_p75,
         CASE WHEN csat_n_hu > 0 THEN 100.0 * csat_good / csat_n_hu END AS csat_pos_hu, csat_n_hu, reopen_n,
         CASE WHEN closed > 0 THEN 100.0 * reopen_n / closed END AS reopen_rate
  FROM agg
), long AS (
  SELECT cohort, tier, wk, 'incoming' AS metric, CAST(incoming AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'closed' AS metric, CAST(closed AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'frt_p75' AS metric, CAST(frt_p75 AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'ow_p75' AS metric, CAST(ow_p75 AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'hufrt_p75' AS metric, CAST(hufrt_p75 AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'csat_pos_hu' AS metric, CAST(csat_pos_hu AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'csat_n_hu' AS metric, CAST(csat_n_hu AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'reopen_n' AS metric, CAST(reopen_n AS DOUBLE) AS value FROM k
  UNION ALL
  SELECT cohort, tier, wk, 'reopen_rate' AS metric, CAST(reopen_rate AS DOUBLE) AS value FROM k
), grid AS (
  SELECT c.cohort, t.tier, m.metric, w.week_index, DATE '2025-12-22' - 7 * (w.week_index - 1) AS wk
  FROM (VALUES ('ALL'), ('A'), ('B'), ('C'), ('D')) c(cohort)
  CROSS JOIN (VALUES ('TOTAL'), ('L1'), ('L2'), ('Expo')) t(tier)
  CROSS JOIN (VALUES ('incoming'), ('closed'), ('frt_p75'), ('ow_p75'), ('hufrt_p75'), ('csat_pos_hu'), ('csat_n_hu'), ('reopen_n'), ('reopen_rate')) m(metric)
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS week_index FROM range(1, 9)) w
), cells AS (
  SELECT g.*, l.value FROM grid g LEFT JOIN long l USING (cohort, tier, metric, wk)
), pairs AS (
  SELECT a.cohort, a.tier, a.metric, a.week_index,
         CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL AND b.value <> 0
              THEN round_even((a.value - b.value) / b.value, 3) END AS change,
         CASE WHEN a.metric IN ('incoming', 'csat_n_hu') THEN 'neutral'
              WHEN a.metric IN ('closed', 'csat_pos_hu') THEN 'high' ELSE 'low' END AS direction
  FROM cells a JOIN cells b ON b.cohort = a.cohort AND b.tier = a.tier AND b.metric = a.metric AND b.week_index = a.week_index + 1
)
SELECT cohort, tier, metric, week_index, change,
       CASE WHEN change IS NULL THEN NULL
            WHEN direction = 'neutral' OR round_even(change * 100, 0) = 0 THEN 'neutral'
            WHEN (direction = 'high' AND change > 0) OR (direction = 'low' AND change < 0) THEN 'good'
            ELSE 'bad' END AS mark
FROM pairs
