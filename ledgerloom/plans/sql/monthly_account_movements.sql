WITH months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(effective_from_date)) - INTERVAL 1 MONTH FROM bank_account), TIMESTAMP '2024-03-01', INTERVAL 1 MONTH))::DATE AS a
),
live AS (
  SELECT DISTINCT m.day, account_num, bank_cd, currency_cd
  FROM (SELECT a AS day FROM months UNION SELECT (a + INTERVAL 1 MONTH)::DATE FROM months) m
  JOIN bank_account v ON v.effective_from_date <= m.day AND v.effective_to_date > m.day AND NOT v.deleted_flg
),
anywhere AS (SELECT DISTINCT day, account_num FROM live),
judged AS (
  SELECT m.a, l.bank_cd, l.currency_cd, l.account_num, l.day = m.a AS at_start
  FROM months m JOIN live l ON l.day = m.a OR l.day = (m.a + INTERVAL 1 MONTH)::DATE
),
accounts AS (
  SELECT a, bank_cd, currency_cd, account_num, bool_or(at_start) AS at_start, bool_or(NOT at_start) AS at_end FROM judged GROUP BY ALL
),
placed AS (
  SELECT x.*, s.account_num IS NOT NULL AS any_start, e.account_num IS NOT NULL AS any_end FROM accounts x
  LEFT JOIN anywhere s ON s.day = x.a AND s.account_num = x.account_num
  LEFT JOIN anywhere e ON e.day = (x.a + INTERVAL 1 MONTH)::DATE AND e.account_num = x.account_num
)
SELECT a AS month_start, bank_cd, currency_cd, count(*) FILTER (WHERE at_start) AS opening_accounts,
  count(*) FILTER (WHERE at_end AND NOT at_start AND NOT any_start) AS opened, count(*) FILTER (WHERE at_end AND NOT at_start AND any_start) AS moved_in,
  count(*) FILTER (WHERE at_start AND NOT at_end AND NOT any_end) AS closed, count(*) FILTER (WHERE at_start AND NOT at_end AND any_end) AS moved_out,
  count(*) FILTER (WHERE at_end) AS closing_accounts
FROM placed GROUP BY a, bank_cd, currency_cd
