WITH features AS (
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
)
SELECT counterparty_rk, effective_from_date, effective_to_date, phone_type_cd, phone_num, trust_system_flg, good_flg, notification_flg, atm_flg, mobile_personal_flg, mobile_work_flg, home_flg, mdmp_flg, wayn_flg, rtll_flg, rtls_flg, cftb_flg, date_weight_flg, contact_quality_code, src_cd FROM features
