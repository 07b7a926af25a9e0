-- Cycle-maintenance schedule rows with normalized circuit and planned year; repeats stay.
WITH s AS (
  SELECT CASE WHEN contains(linename, '-') THEN
                CASE WHEN length(split_part(linename, '-', 1)) < 3 THEN lpad(split_part(linename, '-', 1), 3, '0') ELSE split_part(linename, '-', 1) END
                || '-' ||
                CASE WHEN length(split_part(linename, '-', 2)) < 3 THEN lpad(split_part(linename, '-', 2), 3, '0') ELSE split_part(linename, '-', 2) END
              WHEN length(linename) = 6 THEN substr(linename, 1, 3) || '-' || substr(linename, 4, 3) END AS circuit,
         CASE WHEN regexp_full_match(substr(duedate, 1, 4), '[0-9]{4}') THEN CAST(substr(duedate, 1, 4) AS INTEGER) END AS sched_year,
         region
  FROM trim_schedule WHERE worktype = 'Cycle Maintenance'
)
SELECT circuit, sched_year, region FROM s WHERE circuit IS NOT NULL AND sched_year IS NOT NULL
