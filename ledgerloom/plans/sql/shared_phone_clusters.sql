WITH RECURSIVE persons AS (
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
features AS (
  SELECT counterparty_rk, effective_from_date, effective_to_date,
    contact_type_cd AS phone_type_cd, contact_desc AS phone_num,
    CAST(trust_system_flg AS INTEGER) AS trust_system_flg,
    CASE WHEN lower(contact_quality_code) LIKE '%good%' THEN 1 ELSE 0 END AS good_flg,
    CASE WHEN contact_type_cd = 'NotificPhone' THEN 1 ELSE 0 END AS notification_flg,
    CASE WHEN contact_type_cd = 'ATMPhone' THEN 1 ELSE 0 END AS atm_flg,
    CASE WHEN contact_type_cd = 'MobilePersonalPhone' THEN 1 ELSE 0 END AS mobile_personal_flg,
    CASE WHEN contact_type_cd = 'MobileWorkNumber' THEN 1 ELSE 0 END AS mobile_work_flg,
    CASE WHEN contact_type_cd = 'HomePhone' THEN 1 ELSE 0 END AS home_flg,
    CASE WHEN src_cd = 'MDMP' THEN 1 ELSE 0 END AS mdmp_flg,
    CASE WHEN src_cd = 'WAYN' THEN 1 ELSE 0 END AS wayn_flg,
    CASE WHEN src_cd = 'RTLL' THEN 1 ELSE 0 END AS rtll_flg,
    CASE WHEN src_cd = 'RTLS' THEN 1 ELSE 0 END AS rtls_flg,
    CASE WHEN src_cd = 'CFTB' THEN 1 ELSE 0 END AS cftb_flg,
    CASE WHEN effective_from_date = max(effective_from_date) OVER (PARTITION BY contact_desc) THEN 1 ELSE 0 END AS date_weight_flg,
    contact_quality_code, src_cd
  FROM counterparty_contact
  WHERE src_cd IN ('MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB')
),
resolved AS (
  SELECT counterparty_rk, effective_from_date, effective_to_date, phone_type_cd, phone_num, trust_system_flg, good_flg, notification_flg, atm_flg, mobile_personal_flg, mobile_work_flg, home_flg, mdmp_flg, wayn_flg, rtll_flg, rtls_flg, cftb_flg, date_weight_flg, contact_quality_code, src_cd FROM features
  WHERE src_cd = 'MDMP' AND counterparty_rk IN (SELECT counterparty_rk FROM cur_persons)
  UNION
  SELECT b.uniq_counterparty_rk AS counterparty_rk, f.effective_from_date, f.effective_to_date, f.phone_type_cd, f.phone_num,
    f.trust_system_flg, f.good_flg, f.notification_flg, f.atm_flg, f.mobile_personal_flg, f.mobile_work_flg, f.home_flg,
    f.mdmp_flg, f.wayn_flg, f.rtll_flg, f.rtls_flg, f.cftb_flg, f.date_weight_flg, f.contact_quality_code, f.src_cd
  FROM features f
  JOIN cur_bridge b ON b.counterparty_rk = f.counterparty_rk
  JOIN cur_persons p ON p.counterparty_rk = b.uniq_counterparty_rk
  WHERE f.src_cd <> 'MDMP'
)
, linking AS (
  SELECT phone_num FROM resolved WHERE phone_num IS NOT NULL
  GROUP BY phone_num HAVING count(DISTINCT counterparty_rk) BETWEEN 2 AND 100
),
members AS (
  SELECT DISTINCT counterparty_rk, phone_num FROM resolved WHERE phone_num IN (SELECT phone_num FROM linking)
),
edges AS (
  SELECT DISTINCT a.counterparty_rk AS a, b.counterparty_rk AS b
  FROM members a JOIN members b ON a.phone_num = b.phone_num
),
reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
),
labels AS (SELECT a AS counterparty_rk, min(b) AS cluster_rk FROM reach GROUP BY a),
sizes AS (SELECT cluster_rk, count(*) AS cluster_size FROM labels GROUP BY cluster_rk)
SELECT l.counterparty_rk, l.cluster_rk, s.cluster_size FROM labels l JOIN sizes s USING (cluster_rk)
WHERE s.cluster_size >= 2
