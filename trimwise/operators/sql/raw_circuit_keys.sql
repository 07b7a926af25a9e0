-- Every distinct raw circuit spelling per source beside that source's normalized key.
SELECT DISTINCT source, raw, circuit FROM (
  SELECT 'timesheet' AS source, linename AS raw, CASE WHEN length(linename) > 8 THEN NULL WHEN len(string_split(linename, '-')) = 2 THEN split_part(linename, '-', 1) || '-' || CASE WHEN length(split_part(linename, '-', 2)) IN (1, 2) THEN lpad(split_part(linename, '-', 2), 3, '0') ELSE split_part(linename, '-', 2) END ELSE substr(linename, 1, 3) || '-' || substr(linename, 4, 3) END AS circuit FROM timesheets WHERE linename IS NOT NULL
  UNION ALL SELECT 'crew', linename, CASE WHEN contains(linename, '-') THEN CASE WHEN length(split_part(linename, '-', 1)) < 3 THEN lpad(split_part(linename, '-', 1), 3, '0') ELSE split_part(linename, '-', 1) END || '-' || CASE WHEN length(split_part(linename, '-', 2)) < 3 THEN lpad(split_part(linename, '-', 2), 3, '0') ELSE split_part(linename, '-', 2) END END FROM crew_lines WHERE linename IS NOT NULL
  UNION ALL SELECT 'schedule', linename, CASE WHEN contains(linename, '-') THEN CASE WHEN length(split_part(linename, '-', 1)) < 3 THEN lpad(split_part(linename, '-', 1), 3, '0') ELSE split_part(linename, '-', 1) END || '-' || CASE WHEN length(split_part(linename, '-', 2)) < 3 THEN lpad(split_part(linename, '-', 2), 3, '0') ELSE split_part(linename, '-', 2) END WHEN length(linename) = 6 THEN substr(linename, 1, 3) || '-' || substr(linename, 4, 3) END FROM trim_schedule WHERE linename IS NOT NULL
  UNION ALL SELECT 'feeder', supply_fdr_curr, CASE WHEN length(supply_fdr_curr) > 6 OR regexp_matches(supply_fdr_curr, '[^A-Za-z0-9]') THEN '000-000' ELSE substr(CASE WHEN length(supply_fdr_curr) < 6 THEN lpad(supply_fdr_curr, 6, '0') ELSE supply_fdr_curr END, 1, 3) || '-' || substr(CASE WHEN length(supply_fdr_curr) < 6 THEN lpad(supply_fdr_curr, 6, '0') ELSE supply_fdr_curr END, 4, 3) END FROM outages WHERE supply_fdr_curr IS NOT NULL
  UNION ALL SELECT 'feeder', feeder2_num, CASE WHEN length(feeder2_num) > 6 OR regexp_matches(feeder2_num, '[^A-Za-z0-9]') THEN '000-000' ELSE substr(CASE WHEN length(feeder2_num) < 6 THEN lpad(feeder2_num, 6, '0') ELSE feeder2_num END, 1, 3) || '-' || substr(CASE WHEN length(feeder2_num) < 6 THEN lpad(feeder2_num, 6, '0') ELSE feeder2_num END, 4, 3) END FROM canopy_samples WHERE feeder2_num IS NOT NULL
  UNION ALL SELECT 'substation', substation, CASE WHEN length(substation) < 3 THEN lpad(substation, 3, '0') ELSE substation END FROM substations WHERE substation IS NOT NULL
)
