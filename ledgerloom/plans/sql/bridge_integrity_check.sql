SELECT DISTINCT counterparty_rk, 'null_master' AS problem
FROM counterparty_x_uniq_counterparty WHERE uniq_counterparty_rk IS NULL
UNION
SELECT DISTINCT b.counterparty_rk, 'unknown_master' FROM counterparty_x_uniq_counterparty b
WHERE b.uniq_counterparty_rk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM counterparty p WHERE p.src_cd = 'MDMP' AND p.counterparty_rk = b.uniq_counterparty_rk)
UNION
SELECT counterparty_rk, 'several_current_masters' FROM counterparty_x_uniq_counterparty
WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01'
GROUP BY counterparty_rk HAVING count(DISTINCT uniq_counterparty_rk) >= 2
