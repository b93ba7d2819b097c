WITH acc AS (SELECT * FROM bank_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg),
own AS (SELECT account_num, counterparty_rk FROM counterparty_x_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01'),
names AS (SELECT counterparty_rk, counterparty_name FROM counterparty WHERE src_cd = 'MDMP' AND effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01'),
cur AS (SELECT currency_cd, currency_abc_cd FROM dict_currency WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg),
st AS (SELECT status_cd, status_name FROM dict_status WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg),
bal AS (SELECT second_order_account_num, balance_name FROM dict_balance_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg),
br AS (SELECT bank_cd, bank_name FROM dict_bank_branch WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg)
SELECT DISTINCT a.account_num, a.account_type, a.account_open_date, o.counterparty_rk, n.counterparty_name,
  c.currency_abc_cd, s.status_name, b.balance_name, r.bank_name
FROM acc a
LEFT JOIN cur c ON c.currency_cd = a.currency_cd
LEFT JOIN st s ON s.status_cd = a.status_cd
LEFT JOIN bal b ON b.second_order_account_num = a.second_order_account_num
LEFT JOIN br r ON r.bank_cd = a.bank_cd
LEFT JOIN own o ON o.account_num = a.account_num
LEFT JOIN names n ON n.counterparty_rk = o.counterparty_rk
