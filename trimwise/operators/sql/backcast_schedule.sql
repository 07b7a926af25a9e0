-- Schedule rows plus two earlier cycle years per circuit, stepped back by the modal gap.
WITH x AS (SELECT 1), sched AS (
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
)
SELECT circuit, sched_year, backcast FROM backcast
