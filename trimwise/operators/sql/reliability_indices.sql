-- Outages and outage minutes per customer served, by operating centre and year, with and without major event days.
WITH e AS (
  SELECT oas_order_no, coalesce(mins_serv_out, 0) AS mins, customers_out,
         CASE WHEN length(supply_fdr_curr) > 6 OR regexp_matches(supply_fdr_curr, '[^A-Za-z0-9]') THEN '000-000'
              ELSE substr(lpad(supply_fdr_curr, 6, '0'), 1, 3) || '-' || substr(lpad(supply_fdr_curr, 6, '0'), 4, 3) END AS circuit,
         CAST(try_strptime(substr(started, 1, 9), '%d%b%Y') AS DATE) AS day
  FROM outages WHERE kind = 'EXTENDED' AND customers_out > 0
), orders AS (
  SELECT circuit, day, customers_out, mins * customers_out AS minutes
  FROM e WHERE day IS NOT NULL AND circuit IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY oas_order_no ORDER BY mins DESC, customers_out DESC, day, circuit) = 1
), circuits AS (
  SELECT substr(feeder, 1, 3) || '-' || substr(feeder, 4, 3) AS circuit, src_op_center AS op_center, customers
  FROM circuit_register WHERE feeder IS NOT NULL AND feeder <> 'DEAD'
  QUALIFY row_number() OVER (PARTITION BY circuit ORDER BY customers NULLS LAST, op_center NULLS LAST) = 1
), served AS (
  SELECT op_center, sum(coalesce(customers, 0)) AS served FROM circuits GROUP BY op_center
), kept AS (
  SELECT op_center, day, year(day) AS year, customers_out, minutes FROM orders JOIN circuits USING (circuit)
), days AS (
  SELECT day, year, sum(minutes) AS minutes FROM kept GROUP BY day, year
), major AS (
  SELECT d.day FROM days d JOIN days p ON p.year BETWEEN d.year - 5 AND d.year - 1 AND p.minutes > 0
  GROUP BY d.day, d.minutes HAVING count(*) > 1 AND d.minutes > exp(avg(ln(p.minutes)) + 2.5 * stddev_samp(ln(p.minutes)))
)
SELECT k.op_center, k.year, count(*) AS outages, any_value(s.served) AS served,
       sum(k.customers_out) / nullif(any_value(s.served), 0) AS saifi,
       sum(k.minutes) / nullif(any_value(s.served), 0) AS saidi,
       coalesce(sum(k.minutes) FILTER (k.day NOT IN (SELECT day FROM major)), 0) / nullif(any_value(s.served), 0) AS saidi_normal
FROM kept k JOIN served s ON k.op_center IS NOT DISTINCT FROM s.op_center
GROUP BY k.op_center, k.year
