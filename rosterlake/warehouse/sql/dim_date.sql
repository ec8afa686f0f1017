-- uses: stage_monthly_performance
SELECT DISTINCT
    year_month,
    year,
    month,
    monthname(year_month) AS month_name,
    quarter(year_month)::INT AS quarter,
    strftime(year_month, '%Y-%m') AS year_month_label
FROM stage_monthly_performance
WHERE year_month IS NOT NULL
