WITH names AS (
  SELECT DISTINCT src_cd = 'MDMP' AS master, counterparty_rk,
    lower(trim(regexp_replace(counterparty_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name
  FROM counterparty WHERE src_cd IN ('MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB')
),
digits AS (
  SELECT DISTINCT src_cd = 'MDMP' AS master, counterparty_rk, substr(regexp_replace(contact_desc, '[^0-9]', '', 'g'), 1, 11) AS digits
  FROM counterparty_contact
  WHERE src_cd IN ('MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB')
    AND contact_type_cd IN ('NotificPhone', 'ATMPhone', 'MobilePersonalPhone', 'MobileWorkNumber', 'HomePhone')
),
numbers AS (
  SELECT DISTINCT master, counterparty_rk, substr(digits, 2) AS number FROM digits WHERE length(digits) = 11 AND digits[1] IN ('7', '8')
),
bridged AS (
  SELECT counterparty_rk FROM counterparty_x_uniq_counterparty
  WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01'
    AND uniq_counterparty_rk IN (SELECT counterparty_rk FROM names WHERE master)
),
found AS (
  SELECT l.counterparty_rk, m.counterparty_rk AS uniq_counterparty_rk, count(DISTINCT ln.number) AS shared_numbers
  FROM names l JOIN names m ON m.master AND l.name = m.name
  JOIN numbers ln ON NOT ln.master AND ln.counterparty_rk = l.counterparty_rk
  JOIN numbers mn ON mn.master AND mn.counterparty_rk = m.counterparty_rk AND mn.number = ln.number
  WHERE NOT l.master AND l.counterparty_rk NOT IN (SELECT counterparty_rk FROM bridged)
  GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY counterparty_rk) AS candidates FROM found
