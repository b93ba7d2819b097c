WITH persons AS (
  SELECT counterparty_rk, effective_from_date, effective_to_date, counterparty_type_cd, src_cd
  FROM counterparty
  WHERE src_cd = 'MDMP' AND counterparty_type_cd IN (
    SELECT counterparty_type_cd FROM dict_counterparty_type_cd
    WHERE src_cd = 'MDMP' AND counterparty_type_desc = 'физическое лицо')
),
cur_persons AS (
  SELECT DISTINCT counterparty_rk FROM persons
  WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date >= DATE '2024-04-02'
),
cur_bridge AS (
  SELECT * FROM counterparty_x_uniq_counterparty
  WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date >= DATE '2024-04-02'
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM counterparty_contact),
reached AS (
  SELECT r.rid, r.src_cd, r.counterparty_rk AS master FROM numbered r
  WHERE r.src_cd = 'MDMP' AND r.counterparty_rk IN (SELECT counterparty_rk FROM cur_persons)
  UNION ALL
  SELECT r.rid, r.src_cd, b.uniq_counterparty_rk FROM numbered r
  JOIN cur_bridge b ON b.counterparty_rk = r.counterparty_rk
  JOIN cur_persons p ON p.counterparty_rk = b.uniq_counterparty_rk
  WHERE r.src_cd IN ('WAYN', 'RTLL', 'RTLS', 'CFTB')
),
per_src AS (
  SELECT src_cd, count(*) AS rows_read, count(*) FILTER (WHERE rid IN (SELECT rid FROM reached)) AS rows_resolved
  FROM numbered GROUP BY src_cd
),
customers AS (SELECT src_cd, count(DISTINCT master) AS resolved_customers FROM reached GROUP BY src_cd)
SELECT p.src_cd, p.rows_read, p.rows_resolved, p.rows_read - p.rows_resolved AS rows_dropped,
  coalesce(c.resolved_customers, 0) AS resolved_customers
FROM per_src p LEFT JOIN customers c ON c.src_cd IS NOT DISTINCT FROM p.src_cd
