WITH bounds AS (
  SELECT min(CAST(create_dttm AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST(create_dttm AT TIME ZONE 'UTC' AS DATE)) AS hi FROM account_changes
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
)
SELECT * FROM calendar
