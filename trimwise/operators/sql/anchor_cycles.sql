-- Both ends of every pair that equals or beats the best pair so far, by ascending year.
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
)
SELECT circuit, year FROM anchors
