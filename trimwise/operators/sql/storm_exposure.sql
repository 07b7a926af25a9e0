-- Per station: days with gusts above the all-station mean + 2 sample std, and thunderstorm days.
WITH w AS (
  SELECT weather_stn, max_gust_speed_mph AS g, events
  FROM weather_obs
  WHERE coalesce(TRY_CAST(try_strptime(cst, '%Y-%-m-%-d') AS DATE), TRY_CAST(try_strptime(cdt, '%Y-%-m-%-d') AS DATE),
                 TRY_CAST(try_strptime(est, '%Y-%-m-%-d') AS DATE), TRY_CAST(try_strptime(edt, '%Y-%-m-%-d') AS DATE)) IS NOT NULL
), t AS (SELECT avg(g) + 2 * stddev_samp(g) AS thr FROM w)
SELECT weather_stn, count(*) FILTER (WHERE g > thr) AS gust_days,
       count(*) FILTER (WHERE events IN ('Fog-Rain-Hail-Thunderstorm', 'Fog-Rain-Snow-Thunderstorm', 'Fog-Rain-Thunderstorm',
         'Fog-Rain-Thunderstorm-Tornado', 'Fog-Snow-Thunderstorm', 'Fog-Thunderstorm', 'Rain-Hail-Thunderstorm',
         'Rain-Hail-Thunderstorm-Tornado', 'Rain-Snow-Hail-Thunderstorm', 'Rain-Snow-Thunderstorm', 'Rain-Thunderstorm',
         'Rain-Thunderstorm-Tornado', 'Snow-Thunderstorm', 'Thunderstorm')) AS storm_days
FROM w, t GROUP BY weather_stn
