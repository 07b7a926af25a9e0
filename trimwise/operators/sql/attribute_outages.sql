-- Each distinct extended outage day attached to the latest trim month strictly before it.
WITH hist AS (
  SELECT * FROM (WITH kept AS (
    SELECT coalesce(linename, '0') AS linename, coalesce(tto, '0') AS tto, coalesce(labdate, '0') AS labdate,
           coalesce(noqtrspans, 0) AS noqtrspans, coalesce(brushacres, 0) AS brushacres,
           coalesce(noofremovals, 0) AS noofremovals, coalesce(nooftrims, 0) AS nooftrims,
           coalesce(qtrspanhours, 0) AS qtrspanhours, coalesce(brushhours, 0) AS brushhours,
           coalesce(removalhours, 0) AS removalhours, coalesce(trimhours, 0) AS trimhours,
           coalesce(totalcost, 0) AS totalcost
    FROM timesheets WHERE lower(activity) = 'sott'
  ), rollup AS (
    SELECT linename, tto, labdate,
           CAST(sum(CAST(noqtrspans AS DECIMAL(38,9))) AS DOUBLE) AS no_qtr_spans,
           CAST(sum(CAST(brushacres AS DECIMAL(38,9))) AS DOUBLE) AS brush_acres,
           CAST(sum(CAST(noofremovals AS DECIMAL(38,9))) AS DOUBLE) AS no_of_rem,
           CAST(sum(CAST(nooftrims AS DECIMAL(38,9))) AS DOUBLE) AS no_of_trims,
           CAST(sum(CAST(qtrspanhours AS DECIMAL(38,9))) AS DOUBLE) AS qsp_hr,
           CAST(sum(CAST(brushhours AS DECIMAL(38,9))) AS DOUBLE) AS brush_hr,
           CAST(sum(CAST(removalhours AS DECIMAL(38,9))) AS DOUBLE) AS rem_hr,
           CAST(sum(CAST(trimhours AS DECIMAL(38,9))) AS DOUBLE) AS trim_hr,
           CAST(sum(CAST(totalcost AS DECIMAL(38,9))) AS DOUBLE) AS total_cost
    FROM kept GROUP BY linename, tto, labdate
  ), dated AS (
    SELECT *, CASE WHEN regexp_full_match(labdate, '[0-9]{8}') THEN CAST(try_strptime(labdate, '%Y%m%d') AS DATE) END AS work_date
    FROM rollup WHERE length(linename) < 9
  )
  SELECT CASE WHEN length(linename) > 8 THEN NULL
              WHEN len(string_split(linename, '-')) = 2 THEN
                split_part(linename, '-', 1) || '-' ||
                CASE WHEN length(split_part(linename, '-', 2)) IN (1, 2) THEN lpad(split_part(linename, '-', 2), 3, '0')
                     ELSE split_part(linename, '-', 2) END
              ELSE substr(linename, 1, 3) || '-' || substr(linename, 4, 3) END AS circuit,
         CAST(year(work_date) AS INTEGER) AS year, work_date, tto,
         no_qtr_spans, brush_acres, no_of_rem, no_of_trims, qsp_hr, brush_hr, rem_hr, trim_hr, total_cost,
         qsp_hr + brush_hr + rem_hr + trim_hr AS total_hr
  FROM dated WHERE work_date IS NOT NULL
  ))
, bounds AS (
  SELECT circuit, year, min(work_date) AS first_d, max(work_date) AS last_d FROM hist GROUP BY circuit, year
), moves AS (
  SELECT *, coalesce(lead(year) OVER w = year + 1 AND date_diff('day', last_d, lead(first_d) OVER w) < 14, false) AS moves
  FROM bounds WINDOW w AS (PARTITION BY circuit ORDER BY year)
), target AS (
  SELECT *, min(CASE WHEN NOT moves THEN year END) OVER (PARTITION BY circuit ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS target_year
  FROM moves
), cmap AS (
  SELECT t.circuit, t.year, t.target_year, b.first_d AS new_date
  FROM target t JOIN bounds b ON b.circuit = t.circuit AND b.year = t.target_year WHERE t.moves
), applied AS (
  SELECT h.circuit, coalesce(c.target_year, h.year) AS year, coalesce(c.new_date, h.work_date) AS work_date,
         h.no_qtr_spans, h.brush_acres, h.no_of_rem, h.no_of_trims, h.qsp_hr, h.brush_hr, h.rem_hr, h.trim_hr, h.total_cost, h.total_hr
  FROM hist h LEFT JOIN cmap c ON c.circuit = h.circuit AND c.year = h.year
), profile AS (
  SELECT circuit, year, CAST(sum(CAST(total_cost AS DECIMAL(38,9))) AS DOUBLE) AS total_cost,
         CAST(sum(CAST(no_of_trims AS DECIMAL(38,9))) AS DOUBLE) AS no_of_trims, count(DISTINCT work_date) AS work_dates,
         sum(CAST(total_cost AS DECIMAL(38,9))) AS cost_exact
  FROM applied GROUP BY circuit, year
), cand AS (
  SELECT a.circuit, a.year, b.year AS partner_year, a.cost_exact + b.cost_exact AS pair_exact
  FROM profile a JOIN profile b ON a.circuit = b.circuit AND b.year - a.year > 3
), pairs AS (
  SELECT circuit, year, arg_max(partner_year, (pair_exact, partner_year)) AS partner_year, max(pair_exact) AS pair_exact
  FROM cand GROUP BY circuit, year
), kept AS (
  SELECT *, max(pair_exact) OVER (PARTITION BY circuit ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM pairs
), anchors AS (
  SELECT DISTINCT circuit, year FROM (SELECT circuit, year FROM kept WHERE pair_exact >= best
                                      UNION ALL SELECT circuit, partner_year FROM kept WHERE pair_exact >= best)
), sched AS (
  SELECT circuit, sched_year FROM (WITH s0 AS (
  SELECT CASE WHEN contains(linename, '-') THEN
                CASE WHEN length(split_part(linename, '-', 1)) < 3 THEN lpad(split_part(linename, '-', 1), 3, '0') ELSE split_part(linename, '-', 1) END
                || '-' ||
                CASE WHEN length(split_part(linename, '-', 2)) < 3 THEN lpad(split_part(linename, '-', 2), 3, '0') ELSE split_part(linename, '-', 2) END
              WHEN length(linename) = 6 THEN substr(linename, 1, 3) || '-' || substr(linename, 4, 3) END AS circuit,
         CASE WHEN regexp_full_match(substr(duedate, 1, 4), '[0-9]{4}') THEN CAST(substr(duedate, 1, 4) AS INTEGER) END AS sched_year,
         region
  FROM trim_schedule WHERE worktype = 'Cycle Maintenance'
)
SELECT circuit, sched_year, region FROM s0 WHERE circuit IS NOT NULL AND sched_year IS NOT NULL)
), gaps AS (
  SELECT circuit, y - lag(y) OVER (PARTITION BY circuit ORDER BY y) AS gap, y FROM (SELECT DISTINCT circuit, sched_year AS y FROM sched)
), modal AS (
  SELECT circuit, min(y) AS first_y, count(*) AS n,
         (SELECT g FROM (SELECT gap AS g, count(*) AS c FROM gaps g2 WHERE g2.circuit = gaps.circuit AND gap IS NOT NULL GROUP BY gap) ORDER BY c DESC, g ASC LIMIT 1) AS gap
  FROM gaps GROUP BY circuit
), backcast AS (
  SELECT circuit, sched_year, false AS backcast FROM sched
  UNION ALL SELECT circuit, first_y - gap, true FROM modal WHERE n >= 2 AND gap IS NOT NULL
  UNION ALL SELECT circuit, first_y - 2 * gap, true FROM modal WHERE n >= 2 AND gap IS NOT NULL
), selected AS (
  SELECT p.circuit, p.year, a.circuit IS NOT NULL AS anchored,
         a.circuit IS NULL AND EXISTS (SELECT 1 FROM backcast b WHERE b.circuit = p.circuit AND abs(b.sched_year - p.year) <= 1)
           AND p.work_dates > 1 AND p.no_of_trims > 0 AS promoted,
         p.no_of_trims, p.work_dates
  FROM profile p LEFT JOIN anchors a ON a.circuit = p.circuit AND a.year = p.year
), cycles AS (
  SELECT circuit, year FROM selected WHERE (anchored OR promoted) AND NOT (no_of_trims = 0 AND work_dates = 1)
), totals AS (
  SELECT a.circuit, a.year,
         CAST(sum(CAST(no_qtr_spans AS DECIMAL(38,9))) AS DOUBLE) AS curr_no_qtr_spans,
         CAST(sum(CAST(brush_acres AS DECIMAL(38,9))) AS DOUBLE) AS curr_brush_acres,
         CAST(sum(CAST(no_of_rem AS DECIMAL(38,9))) AS DOUBLE) AS curr_no_of_rem,
         CAST(sum(CAST(no_of_trims AS DECIMAL(38,9))) AS DOUBLE) AS curr_no_of_trims,
         CAST(sum(CAST(qsp_hr AS DECIMAL(38,9))) AS DOUBLE) AS curr_qsp_hr,
         CAST(sum(CAST(brush_hr AS DECIMAL(38,9))) AS DOUBLE) AS curr_brush_hr,
         CAST(sum(CAST(rem_hr AS DECIMAL(38,9))) AS DOUBLE) AS curr_rem_hr,
         CAST(sum(CAST(trim_hr AS DECIMAL(38,9))) AS DOUBLE) AS curr_trim_hr,
         CAST(sum(CAST(total_cost AS DECIMAL(38,9))) AS DOUBLE) AS curr_total_cost,
         CAST(sum(CAST(total_hr AS DECIMAL(38,9))) AS DOUBLE) AS curr_total_hr,
         CAST(date_diff('day', min(work_date), max(work_date)) AS INTEGER) AS curr_durtn_days
  FROM applied a SEMI JOIN cycles c ON c.circuit = a.circuit AND c.year = a.year GROUP BY a.circuit, a.year
), starts AS (
  SELECT circuit, year, CAST(month(min(work_date)) AS INTEGER) AS start_month FROM hist GROUP BY circuit, year
), history AS (
  SELECT t.*, lag(curr_no_qtr_spans) OVER w AS prev_no_qtr_spans, lag(curr_brush_acres) OVER w AS prev_brush_acres, lag(curr_no_of_rem) OVER w AS prev_no_of_rem, lag(curr_no_of_trims) OVER w AS prev_no_of_trims, lag(curr_qsp_hr) OVER w AS prev_qsp_hr, lag(curr_brush_hr) OVER w AS prev_brush_hr, lag(curr_rem_hr) OVER w AS prev_rem_hr, lag(curr_trim_hr) OVER w AS prev_trim_hr, lag(curr_total_cost) OVER w AS prev_total_cost, lag(curr_total_hr) OVER w AS prev_total_hr, lag(curr_durtn_days) OVER w AS prev_durtn_days,
         CAST(lag(t.year) OVER w AS INTEGER) AS prev_trim_yr, CAST(t.year - lag(t.year) OVER w AS INTEGER) AS yrs_since_trim,
         s.start_month AS trim_month
  FROM totals t LEFT JOIN starts s ON s.circuit = t.circuit AND s.year = t.year
  WINDOW w AS (PARTITION BY t.circuit ORDER BY t.year)
), sched_gaps AS (
  SELECT circuit, y - lag(y) OVER (PARTITION BY circuit ORDER BY y) AS gap FROM (SELECT circuit, sched_year AS y FROM backcast)
), sched_n AS (SELECT circuit, count(*) AS n FROM backcast GROUP BY circuit),
sched_mode AS (
  SELECT circuit, gap FROM (SELECT circuit, gap, row_number() OVER (PARTITION BY circuit ORDER BY count(*) DESC, gap) AS r
                            FROM sched_gaps WHERE gap IS NOT NULL GROUP BY circuit, gap) WHERE r = 1
), cyc_gaps AS (
  SELECT circuit, year - lag(year) OVER (PARTITION BY circuit ORDER BY year) AS gap FROM history
), cyc_mode AS (
  SELECT circuit, gap FROM (SELECT circuit, gap, row_number() OVER (PARTITION BY circuit ORDER BY count(*) DESC, gap) AS r
                            FROM cyc_gaps WHERE gap IS NOT NULL GROUP BY circuit, gap) WHERE r = 1
), lengths AS (
  SELECT h.circuit,
         CAST(CASE WHEN n.n >= 2 THEN CASE WHEN s.gap < 4 THEN 4 WHEN s.gap IN (5, 7, 8) THEN 6 ELSE s.gap END ELSE c.gap END AS INTEGER) AS cycle_length,
         CASE WHEN n.n >= 2 THEN 'schedule' WHEN c.gap IS NOT NULL THEN 'cycles' END AS source
  FROM (SELECT DISTINCT circuit FROM history) h LEFT JOIN sched_n n ON n.circuit = h.circuit
  LEFT JOIN sched_mode s ON s.circuit = h.circuit LEFT JOIN cyc_mode c ON c.circuit = h.circuit
), ends AS (
  SELECT circuit, min(year) AS fy, arg_min(trim_month, year) AS fm, max(year) AS ly, arg_max(trim_month, year) AS lm FROM history GROUP BY circuit
), steps AS (
  SELECT e.*, l.cycle_length, i FROM ends e JOIN lengths l ON l.circuit = e.circuit AND l.cycle_length IS NOT NULL, range(0, 4) t(i)
), calendar AS (
SELECT DISTINCT circuit, trim_date FROM (
  SELECT circuit, make_date(CAST(fy - i * cycle_length AS BIGINT), fm, 1) AS trim_date FROM steps WHERE fm IS NOT NULL
  UNION ALL SELECT circuit, make_date(CAST(ly + i * cycle_length AS BIGINT), lm, 1) FROM steps WHERE lm IS NOT NULL)
), ext AS (
SELECT * FROM (WITH e AS (
  SELECT CASE WHEN length(supply_fdr_curr) > 6 OR regexp_matches(supply_fdr_curr, '[^A-Za-z0-9]') THEN '000-000'
              ELSE substr(lpad(supply_fdr_curr, 6, '0'), 1, 3) || '-' || substr(lpad(supply_fdr_curr, 6, '0'), 4, 3) END AS circuit,
         CAST(try_strptime(substr(started, 1, 9), '%d%b%Y') AS DATE) AS outage_date, oas_order_no
  FROM outages WHERE kind = 'EXTENDED' AND customers_out > 0
)
SELECT circuit, outage_date, oas_order_no FROM e WHERE outage_date IS NOT NULL AND circuit IS NOT NULL)
), days AS (SELECT DISTINCT circuit, outage_date FROM ext),
attributed AS (
  SELECT d.circuit, d.outage_date, max(c.trim_date) AS trim_date
  FROM days d JOIN calendar c ON c.circuit = d.circuit AND c.trim_date < d.outage_date
  GROUP BY d.circuit, d.outage_date
)
SELECT circuit, outage_date, trim_date, CAST(date_diff('day', trim_date, outage_date) AS INTEGER) AS days_since_trim FROM attributed
