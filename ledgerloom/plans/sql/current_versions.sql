WITH staged AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn,
    sha256(coalesce(status_nm, '#$%^&') || CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || coalesce(operation_type, '#$%^&') || CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS hash
  FROM account_changes
),
stage1 AS (SELECT * FROM (SELECT * FROM staged WHERE updated_dttm < TIMESTAMPTZ '2024-01-15 00:00:00+00')),
delta1 AS (SELECT *, TIMESTAMPTZ '2024-01-15 00:00:00+00' AS load_dttm FROM stage1),
h1 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, TIMESTAMPTZ '2024-01-15 00:00:00+00' AS valid_from_dttm, TIMESTAMPTZ '2999-12-31 23:59:59+00' AS valid_to_dttm,
    CASE WHEN operation_type = 'D' THEN 'Y' END AS deleted_flg,
    CASE WHEN operation_type = 'D' THEN updated_dttm END AS deleted_dttm
  FROM delta1
),
stage2 AS (SELECT * FROM (SELECT * FROM staged WHERE updated_dttm < TIMESTAMPTZ '2024-02-01 00:00:00+00')),
delta2 AS (
  SELECT *, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS load_dttm FROM stage2
  WHERE NOT (id IN (SELECT id FROM h1) AND hash IN (SELECT hash FROM h1))
),
closed2 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, valid_from_dttm,
    CASE WHEN id IN (SELECT id FROM delta2 WHERE operation_type IN ('U', 'D')) THEN TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 1 SECOND ELSE valid_to_dttm END AS valid_to_dttm,
    deleted_flg, deleted_dttm,
    id IN (SELECT id FROM delta2 WHERE operation_type IN ('U', 'D')) AS was_closed
  FROM h1
),
h2 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, valid_from_dttm, valid_to_dttm, deleted_flg, deleted_dttm FROM closed2
  UNION ALL
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS valid_from_dttm, TIMESTAMPTZ '2999-12-31 23:59:59+00' AS valid_to_dttm,
    CASE WHEN operation_type = 'D' THEN 'Y' END AS deleted_flg,
    CASE WHEN operation_type = 'D' THEN updated_dttm END AS deleted_dttm
  FROM delta2
),
stage3 AS (SELECT * FROM (SELECT * FROM staged WHERE updated_dttm < TIMESTAMPTZ '2024-03-01 00:00:00+00')),
delta3 AS (
  SELECT *, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS load_dttm FROM stage3
  WHERE NOT (id IN (SELECT id FROM h2) AND hash IN (SELECT hash FROM h2))
),
closed3 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, valid_from_dttm,
    CASE WHEN id IN (SELECT id FROM delta3 WHERE operation_type IN ('U', 'D')) THEN TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 1 SECOND ELSE valid_to_dttm END AS valid_to_dttm,
    deleted_flg, deleted_dttm,
    id IN (SELECT id FROM delta3 WHERE operation_type IN ('U', 'D')) AS was_closed
  FROM h2
),
h3 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, valid_from_dttm, valid_to_dttm, deleted_flg, deleted_dttm FROM closed3
  UNION ALL
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS valid_from_dttm, TIMESTAMPTZ '2999-12-31 23:59:59+00' AS valid_to_dttm,
    CASE WHEN operation_type = 'D' THEN 'Y' END AS deleted_flg,
    CASE WHEN operation_type = 'D' THEN updated_dttm END AS deleted_dttm
  FROM delta3
),
stage4 AS (SELECT * FROM staged),
delta4 AS (
  SELECT *, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS load_dttm FROM stage4
  WHERE NOT (id IN (SELECT id FROM h3) AND hash IN (SELECT hash FROM h3))
),
closed4 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, valid_from_dttm,
    CASE WHEN id IN (SELECT id FROM delta4 WHERE operation_type IN ('U', 'D')) THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 1 SECOND ELSE valid_to_dttm END AS valid_to_dttm,
    deleted_flg, deleted_dttm,
    id IN (SELECT id FROM delta4 WHERE operation_type IN ('U', 'D')) AS was_closed
  FROM h3
),
h4 AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, valid_from_dttm, valid_to_dttm, deleted_flg, deleted_dttm FROM closed4
  UNION ALL
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash, load_dttm, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS valid_from_dttm, TIMESTAMPTZ '2999-12-31 23:59:59+00' AS valid_to_dttm,
    CASE WHEN operation_type = 'D' THEN 'Y' END AS deleted_flg,
    CASE WHEN operation_type = 'D' THEN updated_dttm END AS deleted_dttm
  FROM delta4
)
SELECT id, status_nm, create_dttm AT TIME ZONE 'UTC' AS create_dttm, update_dttm AT TIME ZONE 'UTC' AS update_dttm,
  operation_type, load_dttm AT TIME ZONE 'UTC' AS load_dttm, hash, valid_from_dttm AT TIME ZONE 'UTC' AS valid_from_dttm,
  valid_to_dttm AT TIME ZONE 'UTC' AS valid_to_dttm, change_lsn
FROM h4 WHERE valid_to_dttm > TIMESTAMPTZ '2024-04-01 00:00:00+00'
