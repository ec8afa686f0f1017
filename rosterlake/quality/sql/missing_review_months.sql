-- uses: roster, stage_monthly_performance
WITH calendar AS (
    SELECT unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE
        AS year_month
    FROM stage_monthly_performance
), missing AS (
    SELECT employee_id, year_month
    FROM roster JOIN calendar
        ON year_month >= date_trunc('month', hire_date)
        AND year_month <= coalesce(exit_date, DATE '9999-12-31')
    EXCEPT
    SELECT employee_id, year_month FROM stage_monthly_performance
), runs AS (
    SELECT *, year(year_month) * 12 + month(year_month)
        - row_number() OVER (PARTITION BY employee_id ORDER BY year_month) AS run
    FROM missing
)
SELECT
    employee_id,
    min(year_month) AS gap_start,
    max(year_month) AS gap_end,
    count(*)::INT AS months_missing
FROM runs
GROUP BY employee_id, run
