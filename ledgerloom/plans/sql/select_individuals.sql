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
)
SELECT * FROM persons
