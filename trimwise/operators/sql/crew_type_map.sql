-- Every raw crew-type label with its slug and its lenient and strict crew class.
WITH labels AS (
  SELECT crewtype FROM timesheets WHERE crewtype IS NOT NULL
  UNION SELECT crewtype FROM crew_lines WHERE crewtype IS NOT NULL
), slugged AS (
  SELECT crewtype, regexp_replace(lower(crewtype), '[^\p{L}\p{M}\p{Nd}\p{Pc}]+', '_', 'g') AS slug FROM labels
), mapped AS (
  SELECT crewtype, slug,
         CASE slug WHEN 'planner' THEN 'jobplanner' WHEN 'jobplanner' THEN 'jobplanner'
                   WHEN 'manual' THEN 'climbing' WHEN 'climbing' THEN 'climbing' WHEN 'climbing_t' THEN 'climbing'
                   WHEN 'mower' THEN 'mowing' WHEN 'mowing_t' THEN 'mowing'
                   WHEN '70' THEN 'bucket' WHEN '070' THEN 'bucket' WHEN 'bucket' THEN 'bucket'
                   WHEN 'abo' THEN 'other' WHEN 'gcl' THEN 'other' WHEN '2' THEN 'other' WHEN '02' THEN 'other'
                   WHEN 'wr_781' THEN 'other' WHEN 'wr_1251' THEN 'other'
                   WHEN 'jarraff' THEN 'jarraff' WHEN 'helicopter' THEN 'helicopter' WHEN 'tractor' THEN 'tractor' END AS cls
  FROM slugged
)
SELECT crewtype, slug, coalesce(cls, 'other') AS lenient,
       CASE WHEN slug = 'mackenzie' THEN 'metro' ELSE cls END AS strict
FROM mapped
