-- SOTT timesheet lines rolled up per exact (line name, work order, labour date); exact sums.
WITH kept AS (
  SELECT coalesce(linename, '0') AS linename, coalesce(tto, '0') AS tto, coalesce(labdate, '0') AS labdate,
         coalesce(nonprodhours, 0) AS nonprodhours, coalesce(noqtrspans, 0) AS noqtrspans,
         coalesce(brushacres, 0) AS brushacres, coalesce(noofremovals, 0) AS noofremovals,
         coalesce(nooftrims, 0) AS nooftrims, coalesce(qtrspanhours, 0) AS qtrspanhours,
         coalesce(brushhours, 0) AS brushhours, coalesce(removalhours, 0) AS removalhours,
         coalesce(trimhours, 0) AS trimhours, coalesce(totalcost, 0) AS totalcost
  FROM timesheets WHERE lower(activity) = 'sott'
)
SELECT linename, tto, labdate,
       CAST(sum(CAST(nonprodhours AS DECIMAL(38,9))) AS DOUBLE) AS nonprodhours,
       CAST(sum(CAST(noqtrspans AS DECIMAL(38,9))) AS DOUBLE) AS noqtrspans,
       CAST(sum(CAST(brushacres AS DECIMAL(38,9))) AS DOUBLE) AS brushacres,
       CAST(sum(CAST(noofremovals AS DECIMAL(38,9))) AS DOUBLE) AS noofremovals,
       CAST(sum(CAST(nooftrims AS DECIMAL(38,9))) AS DOUBLE) AS nooftrims,
       CAST(sum(CAST(qtrspanhours AS DECIMAL(38,9))) AS DOUBLE) AS qtrspanhours,
       CAST(sum(CAST(brushhours AS DECIMAL(38,9))) AS DOUBLE) AS brushhours,
       CAST(sum(CAST(removalhours AS DECIMAL(38,9))) AS DOUBLE) AS removalhours,
       CAST(sum(CAST(trimhours AS DECIMAL(38,9))) AS DOUBLE) AS trimhours,
       CAST(sum(CAST(totalcost AS DECIMAL(38,9))) AS DOUBLE) AS totalcost
FROM kept GROUP BY linename, tto, labdate
