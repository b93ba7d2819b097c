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
dc AS (SELECT DISTINCT * FROM counterparty_contact),
judged AS (
  SELECT dc.*, CASE
    WHEN src_cd IS NULL OR src_cd NOT IN ('MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB') THEN 'unknown_source'
    WHEN src_cd = 'MDMP' THEN CASE WHEN counterparty_rk IN (SELECT counterparty_rk FROM cur_persons) THEN NULL ELSE 'not_a_current_person' END
    WHEN NOT EXISTS (SELECT 1 FROM cur_bridge b WHERE b.counterparty_rk = dc.counterparty_rk) THEN 'no_current_bridge'
    WHEN NOT EXISTS (SELECT 1 FROM cur_bridge b JOIN cur_persons p ON p.counterparty_rk = b.uniq_counterparty_rk
                     WHERE b.counterparty_rk = dc.counterparty_rk) THEN 'bridge_to_non_person'
  END AS reason
  FROM dc
)
SELECT * FROM judged WHERE reason IS NOT NULL
