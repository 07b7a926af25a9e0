-- Cleaned daily observations: the date from whichever time-zone column parses, measures renamed.
WITH w AS (
  SELECT o.*, coalesce(CAST(try_strptime(o.cst, '%Y-%-m-%-d') AS DATE), CAST(try_strptime(o.cdt, '%Y-%-m-%-d') AS DATE), CAST(try_strptime(o.est, '%Y-%-m-%-d') AS DATE), CAST(try_strptime(o.edt, '%Y-%-m-%-d') AS DATE)) AS obs_date FROM weather_obs o
)
SELECT weather_stn, obs_date, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(year(obs_date) * 10000 + month(obs_date) * 100 + day(obs_date) AS INTEGER) AS labdate,
       max_temperature_f AS temperature_f, max_dew_point_f AS dew_point_f, max_humidity AS humidity,
       max_sea_level_pressure_in AS sea_level_pressure_in, max_visibility_miles AS visibility_miles,
       max_wind_speed_mph AS wind_speed_mph, max_gust_speed_mph AS gust_speed_mph, cloud_cover,
       CASE WHEN TRY_CAST(precipitation_in AS DOUBLE) IS NULL OR isnan(TRY_CAST(precipitation_in AS DOUBLE)) THEN 0.0
            ELSE TRY_CAST(precipitation_in AS DOUBLE) END AS precipitation_in,
       events
FROM w WHERE obs_date IS NOT NULL
