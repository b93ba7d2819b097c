WITH pairs AS (
  SELECT account_num, counterparty_rk, count(*) AS links FROM counterparty_x_account GROUP BY account_num, counterparty_rk
)
SELECT account_num, counterparty_rk, 'unknown_account' AS problem, links FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM bank_account b WHERE b.account_num = p.account_num)
UNION ALL
SELECT account_num, counterparty_rk, 'unknown_counterparty', links FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM counterparty c WHERE c.src_cd = 'MDMP' AND c.counterparty_rk = p.counterparty_rk)
