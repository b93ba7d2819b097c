WITH n AS (
  SELECT count(*) FILTER (WHERE status_nm = 'opened') AS o,
    count(*) FILTER (WHERE status_nm = 'blocked') AS b,
    count(*) FILTER (WHERE status_nm = 'arrested') AS a,
    count(*) FILTER (WHERE status_nm = 'reserved') AS r,
    count(*) FILTER (WHERE status_nm = 'closed') AS c
  FROM account_changes
),
reopened AS (
  SELECT count(*) AS reopened_account FROM account_changes o
  WHERE o.status_nm = 'opened' AND o.id IN (SELECT id FROM account_changes WHERE status_nm = 'closed')
)
SELECT CASE WHEN o > 0 THEN CAST(CAST(((b) * 200000 + o) // (2 * o) // 1000 AS VARCHAR) || '.' || lpad(CAST(((b) * 200000 + o) // (2 * o) % 1000 AS VARCHAR), 3, '0') AS DECIMAL(12,3)) END AS percentage_blocked,
  CASE WHEN o > 0 THEN CAST(CAST(((a) * 200000 + o) // (2 * o) // 1000 AS VARCHAR) || '.' || lpad(CAST(((a) * 200000 + o) // (2 * o) % 1000 AS VARCHAR), 3, '0') AS DECIMAL(12,3)) END AS percentage_arrested,
  CASE WHEN o > 0 THEN CAST(CAST(((r) * 200000 + o) // (2 * o) // 1000 AS VARCHAR) || '.' || lpad(CAST(((r) * 200000 + o) // (2 * o) % 1000 AS VARCHAR), 3, '0') AS DECIMAL(12,3)) END AS percentage_reserved,
  CASE WHEN o > 0 THEN CAST(CAST(((c) * 200000 + o) // (2 * o) // 1000 AS VARCHAR) || '.' || lpad(CAST(((c) * 200000 + o) // (2 * o) % 1000 AS VARCHAR), 3, '0') AS DECIMAL(12,3)) END AS percentage_closed,
  reopened_account
FROM n, reopened
