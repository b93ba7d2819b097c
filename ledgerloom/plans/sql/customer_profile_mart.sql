WITH persons AS (
  SELECT p.counterparty_rk, p.counterparty_name,
    row_number() OVER (PARTITION BY p.counterparty_rk ORDER BY p.effective_from_date DESC, p.counterparty_name) AS nr
  FROM counterparty p
  WHERE p.src_cd = 'MDMP' AND p.effective_from_date <= DATE '2024-04-01' AND p.effective_to_date > DATE '2024-04-01'
    AND p.counterparty_type_cd IN (
      SELECT counterparty_type_cd FROM dict_counterparty_type_cd WHERE src_cd = 'MDMP' AND counterparty_type_desc = 'физическое лицо')
),
owned AS (
  SELECT l.counterparty_rk, a.account_num, a.account_open_date, a.currency_cd
  FROM counterparty_x_account l JOIN bank_account a USING (account_num)
  WHERE l.effective_from_date <= DATE '2024-04-01' AND l.effective_to_date > DATE '2024-04-01'
    AND a.effective_from_date <= DATE '2024-04-01' AND a.effective_to_date > DATE '2024-04-01' AND NOT a.deleted_flg
),
mart AS ({phone_mart})
SELECT p.counterparty_rk AS mdm_customer_rk, p.counterparty_name AS customer_name,
  (SELECT min(effective_from_date) FROM counterparty c WHERE c.src_cd = 'MDMP' AND c.counterparty_rk = p.counterparty_rk) AS customer_since,
  (SELECT count(DISTINCT account_num) FROM owned o WHERE o.counterparty_rk = p.counterparty_rk) AS live_accounts,
  (SELECT min(account_open_date) FROM owned o WHERE o.counterparty_rk = p.counterparty_rk) AS first_account_open_date,
  coalesce((SELECT list_sort(list(DISTINCT currency_cd)) FROM owned o WHERE o.counterparty_rk = p.counterparty_rk), []) AS currencies,
  coalesce((SELECT list_sort(list(DISTINCT phone_num)) FROM mart m WHERE m.mdm_customer_rk = p.counterparty_rk AND main_phone_flg AND phone_num IS NOT NULL), []) AS main_phones
FROM persons p WHERE nr = 1
