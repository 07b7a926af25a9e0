-- Rolled-up lines with a short name and a yyyyMMdd date, keyed by the timesheet circuit rule.
WITH kept AS (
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
