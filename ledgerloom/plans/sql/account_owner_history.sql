WITH versions AS (
  SELECT DISTINCT account_num, counterparty_rk, effective_from_date AS f, effective_to_date AS t
  FROM counterparty_x_account
  WHERE NOT deleted_flg AND effective_from_date < effective_to_date
),
ended AS (
  SELECT *, max(t) OVER (PARTITION BY account_num, counterparty_rk ORDER BY f, t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM versions
),
numbered AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR f > prior_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY account_num, counterparty_rk ORDER BY f, t ROWS UNBOUNDED PRECEDING) AS period
  FROM ended
)
SELECT account_num, counterparty_rk, min(f) AS owned_from, max(t) AS owned_to
FROM numbered GROUP BY account_num, counterparty_rk, period
