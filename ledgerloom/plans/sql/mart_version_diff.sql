WITH old AS ({phone_mart on 2023-10-01}), new AS ({phone_mart on 2024-04-01}),
main AS (
  SELECT 'old' AS build, mdm_customer_rk, phone_num FROM old WHERE main_phone_flg
  UNION SELECT 'new', mdm_customer_rk, phone_num FROM new WHERE main_phone_flg
),
flags AS (
  SELECT 'old' AS build, mdm_customer_rk, phone_num, notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg FROM old
  UNION SELECT 'new', mdm_customer_rk, phone_num, notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg FROM new
),
main_changed AS (
  SELECT DISTINCT mdm_customer_rk FROM (SELECT mdm_customer_rk, phone_num FROM main GROUP BY ALL HAVING count(*) = 1)
),
flags_changed AS (
  SELECT DISTINCT mdm_customer_rk FROM (
    SELECT mdm_customer_rk, phone_num, notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg FROM flags GROUP BY ALL HAVING count(*) = 1
  )
),
touched AS (SELECT * FROM main_changed UNION SELECT * FROM flags_changed)
SELECT t.mdm_customer_rk,
  CASE WHEN t.mdm_customer_rk NOT IN (SELECT mdm_customer_rk FROM old) THEN 'added'
       WHEN t.mdm_customer_rk NOT IN (SELECT mdm_customer_rk FROM new) THEN 'removed' ELSE 'changed' END AS change,
  t.mdm_customer_rk IN (SELECT mdm_customer_rk FROM main_changed) AS main_phone_changed,
  t.mdm_customer_rk IN (SELECT mdm_customer_rk FROM flags_changed) AS flags_changed,
  coalesce((SELECT list(phone_num ORDER BY phone_num NULLS LAST) FROM main m WHERE m.mdm_customer_rk = t.mdm_customer_rk AND build = 'old'), []::VARCHAR[]) AS old_main_phones,
  coalesce((SELECT list(phone_num ORDER BY phone_num NULLS LAST) FROM main m WHERE m.mdm_customer_rk = t.mdm_customer_rk AND build = 'new'), []::VARCHAR[]) AS new_main_phones
FROM touched t
