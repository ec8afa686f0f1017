-- uses: roster
WITH staff AS (
    SELECT * FROM roster
    WHERE hire_date < DATE '2025-01-01' AND (exit_date IS NULL OR exit_date >= hire_date)
), calendar AS (
    SELECT department, unnest(generate_series(
        date_trunc('month', min(hire_date)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH
    ))::DATE AS year_month
    FROM staff
    GROUP BY department
)
SELECT
    department,
    year_month,
    count(*) FILTER (hire_date < year_month AND (exit_date IS NULL OR exit_date >= year_month))
        AS opening_headcount,
    count(*) FILTER (date_trunc('month', hire_date) = year_month) AS hires,
    count(*) FILTER (date_trunc('month', exit_date) = year_month) AS exits,
    opening_headcount + hires - exits AS closing_headcount,
    exits / nullif((opening_headcount + closing_headcount) / 2, 0) * 100 AS turnover_pct
FROM calendar JOIN staff USING (department)
GROUP BY department, year_month
