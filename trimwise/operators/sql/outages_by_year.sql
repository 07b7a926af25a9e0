-- Customer minutes and order counts per feeder circuit and year; all kinds, repeats count.
SELECT CASE WHEN length(supply_fdr_curr) > 6 OR regexp_matches(supply_fdr_curr, '[^A-Za-z0-9]') THEN '000-000'
            ELSE substr(lpad(supply_fdr_curr, 6, '0'), 1, 3) || '-' || substr(lpad(supply_fdr_curr, 6, '0'), 4, 3) END AS circuit,
       year,
       CAST(sum(CAST(coalesce(mins_serv_out, 0) AS DECIMAL(38,9))) AS DOUBLE) AS cmi,
       count(oas_order_no) AS outage_count
FROM outages WHERE supply_fdr_curr IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2
