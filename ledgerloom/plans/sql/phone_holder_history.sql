WITH persons AS (
  SELECT DISTINCT counterparty_rk, effective_from_date AS f, effective_to_date AS t FROM counterparty
  WHERE src_cd = 'MDMP' AND counterparty_type_cd IN (
    SELECT counterparty_type_cd FROM dict_counterparty_type_cd WHERE src_cd = 'MDMP' AND counterparty_type_desc = 'физическое лицо')
),
phones AS (
  SELECT contact_desc AS phone_num, counterparty_rk, src_cd, effective_from_date AS f, effective_to_date AS t FROM counterparty_contact
  WHERE contact_desc IS NOT NULL AND src_cd IN ('MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB')
    AND contact_type_cd IN ('NotificPhone', 'ATMPhone', 'MobilePersonalPhone', 'MobileWorkNumber', 'HomePhone')
),
led AS (
  SELECT phone_num, counterparty_rk AS customer, f, t FROM phones WHERE src_cd = 'MDMP'
  UNION
  SELECT phone_num, uniq_counterparty_rk, greatest(f, b.effective_from_date), least(t, b.effective_to_date)
  FROM phones p JOIN counterparty_x_uniq_counterparty b ON b.counterparty_rk = p.counterparty_rk
  WHERE src_cd <> 'MDMP' AND t IS NOT NULL AND b.effective_to_date IS NOT NULL
),
held AS (
  SELECT DISTINCT phone_num, customer, greatest(l.f, p.f) AS f, least(l.t, p.t) AS t
  FROM led l JOIN persons p ON p.counterparty_rk = l.customer
  WHERE l.t IS NOT NULL AND p.t IS NOT NULL AND greatest(l.f, p.f) < least(l.t, p.t)
),
edges AS (  -- a run starts where none is open and ends where the last one closes
  SELECT phone_num, customer, day, sum(step) AS step FROM (
    SELECT phone_num, customer, f AS day, 1 AS step FROM held UNION ALL SELECT phone_num, customer, t, -1 FROM held
  ) GROUP BY ALL
),
open AS (SELECT *, sum(step) OVER (PARTITION BY phone_num, customer ORDER BY day) AS n FROM edges),
turns AS (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY phone_num, customer ORDER BY day), 0) AS before FROM open
),
ends AS (SELECT *, lead(day) OVER (PARTITION BY phone_num, customer ORDER BY day) AS until FROM turns WHERE (n = 0) <> (before = 0))
SELECT phone_num, customer AS mdm_customer_rk, day AS valid_from, until AS valid_to FROM ends WHERE n > 0
