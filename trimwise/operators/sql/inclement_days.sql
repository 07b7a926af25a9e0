-- Station-days flagged when any observation is at least 90F, at most 20F or wet (>= 0.33 in).
WITH w AS (
  SELECT weather_stn,
         coalesce(CAST(try_strptime(cst, '%Y-%-m-%-d') AS DATE), CAST(try_strptime(cdt, '%Y-%-m-%-d') AS DATE),
                  CAST(try_strptime(est, '%Y-%-m-%-d') AS DATE), CAST(try_strptime(edt, '%Y-%-m-%-d') AS DATE)) AS obs_date,
         max_temperature_f AS t, coalesce(TRY_CAST(precipitation_in AS DOUBLE), 0) AS p
  FROM weather_obs
)
SELECT weather_stn, obs_date,
       CAST(max(CASE WHEN coalesce(t >= 90 OR t <= 20, false) OR coalesce(p >= 0.33, false) THEN 1 ELSE 0 END) AS INTEGER) AS inclement
FROM w WHERE obs_date IS NOT NULL GROUP BY weather_stn, obs_date
