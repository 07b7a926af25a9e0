-- Crew circuit-years credited to a later year, judged on crew lines alone.
WITH crew AS (
  SELECT CASE WHEN length(split_part(linename, '-', 1)) < 3 THEN lpad(split_part(linename, '-', 1), 3, '0') ELSE split_part(linename, '-', 1) END || '-' || CASE WHEN length(split_part(linename, '-', 2)) < 3 THEN lpad(split_part(linename, '-', 2), 3, '0') ELSE split_part(linename, '-', 2) END AS circuit, date, TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(unit, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(unit AS DOUBLE) END AS unit,
         CASE WHEN regexp_full_match(cost, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(cost AS DOUBLE) END AS cost,
         CASE WHEN regexp_replace(lower(crewtype), '[^\p{L}\p{M}\p{Nd}\p{Pc}]+', '_', 'g') = 'mackenzie' THEN 'metro' ELSE CASE regexp_replace(lower(crewtype), '[^\p{L}\p{M}\p{Nd}\p{Pc}]+', '_', 'g') WHEN 'planner' THEN 'jobplanner' WHEN 'jobplanner' THEN 'jobplanner' WHEN 'manual' THEN 'climbing' WHEN 'climbing' THEN 'climbing' WHEN 'climbing_t' THEN 'climbing' WHEN 'mower' THEN 'mowing' WHEN 'mowing_t' THEN 'mowing' WHEN '70' THEN 'bucket' WHEN '070' THEN 'bucket' WHEN 'bucket' THEN 'bucket' WHEN 'abo' THEN 'other' WHEN 'gcl' THEN 'other' WHEN '2' THEN 'other' WHEN '02' THEN 'other' WHEN 'wr_781' THEN 'other' WHEN 'wr_1251' THEN 'other' WHEN 'jarraff' THEN 'jarraff' WHEN 'helicopter' THEN 'helicopter' WHEN 'tractor' THEN 'tractor' END END AS crew_type,
         regexp_replace(lower(contractor), '[^\p{L}\p{M}\p{Nd}\p{Pc}]+', '_', 'g') AS contractor, regexp_replace(lower(equipment), '[^\p{L}\p{M}\p{Nd}\p{Pc}]+', '_', 'g') AS equipment, regexp_replace(lower(worktype), '[^\p{L}\p{M}\p{Nd}\p{Pc}]+', '_', 'g') AS worktype
  FROM crew_lines WHERE activity = 'SOTT' AND length(linename) < 9 AND contains(linename, '-')
), clean AS (
  SELECT * FROM crew WHERE unit IS NOT NULL AND cost IS NOT NULL AND crew_type IS NOT NULL
), bounds AS (
  SELECT circuit, year, min(d) AS first_d, max(d) AS last_d FROM (
    SELECT circuit, year, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS d FROM clean)
  GROUP BY circuit, year
), moves AS (
  SELECT *, coalesce(lead(year) OVER w = year + 1 AND date_diff('day', last_d, lead(first_d) OVER w) < 14, false) AS moves
  FROM bounds WINDOW w AS (PARTITION BY circuit ORDER BY year)
), target AS (
  SELECT *, min(CASE WHEN NOT moves THEN year END) OVER (PARTITION BY circuit ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS target_year
  FROM moves
)
SELECT circuit, year, target_year FROM target WHERE moves
