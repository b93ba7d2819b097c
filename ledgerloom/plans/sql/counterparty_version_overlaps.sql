WITH d AS (SELECT DISTINCT * FROM counterparty),
r AS (SELECT row_number() OVER () AS rid, *, coalesce(effective_to_date, DATE '2999-12-31') AS end_dt FROM d),
cases AS (
  SELECT counterparty_rk, src_cd, 'empty_interval' AS problem, count(*) AS cases
  FROM r WHERE effective_from_date >= effective_to_date GROUP BY counterparty_rk, src_cd
  UNION ALL
  SELECT counterparty_rk, src_cd, 'missing_end', count(*) FROM r WHERE effective_to_date IS NULL GROUP BY counterparty_rk, src_cd
  UNION ALL
  SELECT a.counterparty_rk, a.src_cd, 'overlap', count(*)
  FROM r a JOIN r b
    ON a.counterparty_rk = b.counterparty_rk AND a.src_cd IS NOT DISTINCT FROM b.src_cd AND a.rid < b.rid
   AND a.effective_from_date < a.end_dt AND b.effective_from_date < b.end_dt
   AND a.effective_from_date < b.end_dt AND b.effective_from_date < a.end_dt
  GROUP BY a.counterparty_rk, a.src_cd
)
SELECT * FROM cases WHERE cases > 0
