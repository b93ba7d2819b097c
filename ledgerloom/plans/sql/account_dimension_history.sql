WITH days AS (
  SELECT unnest([effective_from_date, effective_to_date]) AS day FROM bank_account
  UNION SELECT unnest([effective_from_date, effective_to_date]) AS day FROM counterparty_x_account
  UNION SELECT unnest([effective_from_date, effective_to_date]) AS day FROM counterparty
  UNION SELECT unnest([effective_from_date, effective_to_date]) AS day FROM dict_currency
  UNION SELECT unnest([effective_from_date, effective_to_date]) AS day FROM dict_status
  UNION SELECT unnest([effective_from_date, effective_to_date]) AS day FROM dict_balance_account
  UNION SELECT unnest([effective_from_date, effective_to_date]) AS day FROM dict_bank_branch
),
spans AS (SELECT day, lead(day) OVER (ORDER BY day) AS until FROM days WHERE day IS NOT NULL),
shown AS (
  SELECT DISTINCT a.account_num, a.account_type, a.account_open_date, o.counterparty_rk, n.counterparty_name,
    c.currency_abc_cd, s.status_name, b.balance_name, r.bank_name, d.day, d.until
  FROM spans d JOIN bank_account a ON a.effective_from_date <= d.day AND a.effective_to_date > d.day AND NOT a.deleted_flg
  LEFT JOIN dict_currency c ON c.currency_cd = a.currency_cd AND c.effective_from_date <= d.day AND c.effective_to_date > d.day AND NOT c.deleted_flg
  LEFT JOIN dict_status s ON s.status_cd = a.status_cd AND s.effective_from_date <= d.day AND s.effective_to_date > d.day AND NOT s.deleted_flg
  LEFT JOIN dict_balance_account b ON b.second_order_account_num = a.second_order_account_num AND b.effective_from_date <= d.day AND b.effective_to_date > d.day AND NOT b.deleted_flg
  LEFT JOIN dict_bank_branch r ON r.bank_cd = a.bank_cd AND r.effective_from_date <= d.day AND r.effective_to_date > d.day AND NOT r.deleted_flg
  LEFT JOIN counterparty_x_account o ON o.account_num = a.account_num AND o.effective_from_date <= d.day AND o.effective_to_date > d.day
  LEFT JOIN counterparty n ON n.counterparty_rk = o.counterparty_rk AND n.src_cd = 'MDMP' AND n.effective_from_date <= d.day AND n.effective_to_date > d.day
),
breaks AS (
  SELECT *, lag(until) OVER same IS DISTINCT FROM day AS new FROM shown
  WINDOW same AS (PARTITION BY account_num, account_type, account_open_date, counterparty_rk, counterparty_name, currency_abc_cd, status_name, balance_name, bank_name ORDER BY day)
),
runs AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY account_num, account_type, account_open_date, counterparty_rk, counterparty_name, currency_abc_cd, status_name, balance_name, bank_name ORDER BY day) AS run FROM breaks
)
SELECT account_num, account_type, account_open_date, counterparty_rk, counterparty_name, currency_abc_cd, status_name, balance_name, bank_name,
  min(day) AS valid_from, max(until) AS valid_to
FROM runs
GROUP BY account_num, account_type, account_open_date, counterparty_rk, counterparty_name, currency_abc_cd, status_name, balance_name, bank_name, run
