-- Lines that an export repeats from itself (double) or from an export loaded before it (resent), with their cost.
WITH lines AS (
  SELECT source_file, loaded_at, totalcost,
         dense_rank() OVER (ORDER BY activity, linename, tto, labdate, crew_no_1, crewtype, pecontractor, nonprodhours, noqtrspans,
                            brushacres, noofremovals, nooftrims, qtrspanhours, brushhours, removalhours, trimhours, totalcost) AS line
  FROM timesheets
), exports AS (
  SELECT source_file, min(loaded_at) AS first_loaded FROM lines GROUP BY source_file
), sent AS (
  SELECT source_file, first_loaded, totalcost,
         row_number() OVER (PARTITION BY line, source_file) AS copy,
         dense_rank() OVER (PARTITION BY line ORDER BY first_loaded, source_file) AS export_no
  FROM lines JOIN exports USING (source_file)
)
SELECT source_file, first_loaded AT TIME ZONE 'UTC' AS first_loaded, count(*) AS rows,
       count(*) FILTER (copy > 1) AS double_rows,
       count(*) FILTER (copy = 1 AND export_no > 1) AS resent_rows,
       coalesce(sum(totalcost) FILTER (copy > 1 OR export_no > 1), 0) AS repeated_cost
FROM sent GROUP BY source_file, first_loaded
