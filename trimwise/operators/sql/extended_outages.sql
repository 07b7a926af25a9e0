-- Extended outages with customers out, keyed by feeder circuit and dated by the start day.
WITH e AS (
  SELECT CASE WHEN length(supply_fdr_curr) > 6 OR regexp_matches(supply_fdr_curr, '[^A-Za-z0-9]') THEN '000-000'
              ELSE substr(lpad(supply_fdr_curr, 6, '0'), 1, 3) || '-' || substr(lpad(supply_fdr_curr, 6, '0'), 4, 3) END AS circuit,
         CAST(try_strptime(substr(started, 1, 9), '%d%b%Y') AS DATE) AS outage_date, oas_order_no
  FROM outages WHERE kind = 'EXTENDED' AND customers_out > 0
)
SELECT circuit, outage_date, oas_order_no FROM e WHERE outage_date IS NOT NULL AND circuit IS NOT NULL
