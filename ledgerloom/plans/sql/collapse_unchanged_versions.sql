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
),
dup AS (
  SELECT *, CASE WHEN phone_num IS NOT NULL AND count(*) OVER (PARTITION BY phone_num, effective_to_date) > 1 THEN 1 ELSE 0 END AS duplication_flg
  FROM resolved
),
scored AS (
  SELECT *, CAST(
    CASE WHEN effective_to_date IS NULL THEN NULL WHEN effective_to_date >= DATE '2024-04-02' THEN 100000 ELSE 0 END
    + 10000 * trust_system_flg + 1000 * good_flg
    + CASE src_cd WHEN 'MDMP' THEN 500 WHEN 'WAYN' THEN 400 WHEN 'RTLL' THEN 300 WHEN 'RTLS' THEN 200 WHEN 'CFTB' THEN 100 ELSE 0 END
    + CASE phone_type_cd WHEN 'NotificPhone' THEN 50 WHEN 'ATMPhone' THEN 40 WHEN 'MobilePersonalPhone' THEN 30
        WHEN 'MobileWorkNumber' THEN 20 WHEN 'HomePhone' THEN 10 ELSE 0 END
    + date_weight_flg AS INTEGER) AS weight
  FROM dup
),
flags AS (
  SELECT *,
    CASE WHEN duplication_flg = 0 THEN 1 WHEN weight IS NULL THEN NULL
         WHEN weight = max(weight) OVER (PARTITION BY phone_num) THEN 1 ELSE 0 END AS main_dup_flg,
    CASE WHEN weight = max(weight) OVER (PARTITION BY counterparty_rk) THEN 1 ELSE 0 END AS main_phone_flg
  FROM scored
),
with_prev AS (
  SELECT *, row_number() OVER w AS rn,
    lag(notification_flg) OVER w AS prev_notification_flg,
    lag(atm_flg) OVER w AS prev_atm_flg,
    lag(trust_system_flg) OVER w AS prev_trust_system_flg,
    lag(duplication_flg) OVER w AS prev_duplication_flg,
    lag(main_dup_flg) OVER w AS prev_main_dup_flg,
    lag(main_phone_flg) OVER w AS prev_main_phone_flg,
    lag(contact_quality_code) OVER w AS prev_contact_quality_code
  FROM flags
  WINDOW w AS (PARTITION BY counterparty_rk, phone_num ORDER BY effective_from_date ASC NULLS LAST, phone_type_cd ASC NULLS LAST, src_cd ASC NULLS LAST, effective_to_date ASC NULLS LAST, notification_flg ASC NULLS LAST, atm_flg ASC NULLS LAST, trust_system_flg ASC NULLS LAST, duplication_flg ASC NULLS LAST, main_dup_flg ASC NULLS LAST, main_phone_flg ASC NULLS LAST, contact_quality_code ASC NULLS LAST)
),
collapsed AS (
  SELECT *, CASE WHEN rn > 1 AND notification_flg IS NOT DISTINCT FROM prev_notification_flg AND atm_flg IS NOT DISTINCT FROM prev_atm_flg AND trust_system_flg IS NOT DISTINCT FROM prev_trust_system_flg AND duplication_flg IS NOT DISTINCT FROM prev_duplication_flg AND main_dup_flg IS NOT DISTINCT FROM prev_main_dup_flg AND main_phone_flg IS NOT DISTINCT FROM prev_main_phone_flg AND contact_quality_code IS NOT DISTINCT FROM prev_contact_quality_code THEN 0 ELSE 1 END AS keep FROM with_prev
)
SELECT counterparty_rk, phone_type_cd, effective_from_date, effective_to_date, phone_num, src_cd, notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg, main_phone_flg, contact_quality_code, keep FROM collapsed
