WITH bounds AS (
  SELECT min(CAST(updated_dttm AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST(updated_dttm AT TIME ZONE 'UTC' AS DATE)) AS hi FROM account_changes
),
days AS (
  SELECT CAST(g AS DATE) AS date_actual
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS s(g)
  WHERE bounds.lo IS NOT NULL
),
calendar AS (
  SELECT CAST(strftime(date_actual, '%Y%m%d') AS INTEGER) AS date_key,
    date_actual,
    CAST(year(date_actual) AS INTEGER) AS year,
    CAST(quarter(date_actual) AS INTEGER) AS quarter,
    CAST(month(date_actual) AS INTEGER) AS month,
    CAST(week(date_actual) AS INTEGER) AS week,
    CAST(day(date_actual) AS INTEGER) AS day_of_month,
    CAST(isodow(date_actual) AS INTEGER) AS day_of_week,
    isodow(date_actual) <= 5 AS is_weekday,
    isodow(date_actual) >= 6 AS is_holiday,
    CAST(year(date_actual) AS INTEGER) AS fiscal_year
  FROM days
),
counts AS (
  SELECT CAST(updated_dttm AT TIME ZONE 'UTC' AS DATE) AS date_actual,
    count(*) AS full_that_day_operations,
    count(*) FILTER (WHERE operation_type = 'I') AS insert_that_day_counts,
    count(*) FILTER (WHERE operation_type = 'U') AS update_that_day_counts,
    count(*) FILTER (WHERE operation_type = 'D') AS delete_that_day_counts
  FROM account_changes WHERE updated_dttm IS NOT NULL GROUP BY 1
)
SELECT c.date_key, c.date_actual, c.is_holiday, c.is_weekday, c.day_of_month, c.day_of_week,
  strftime(c.date_actual, '%A') AS day_of_week_nm,
  coalesce(n.full_that_day_operations, 0) AS full_that_day_operations,
  coalesce(n.insert_that_day_counts, 0) AS insert_that_day_counts,
  coalesce(n.update_that_day_counts, 0) AS update_that_day_counts,
  coalesce(n.delete_that_day_counts, 0) AS delete_that_day_counts
FROM calendar c LEFT JOIN counts n USING (date_actual)
