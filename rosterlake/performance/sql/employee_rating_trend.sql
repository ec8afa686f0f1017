-- uses: stage_monthly_performance
WITH months AS (
    SELECT employee_id, year_month, avg(performance_rating) AS rating
    FROM stage_monthly_performance
    WHERE year_month IS NOT NULL AND performance_rating IS NOT NULL
    GROUP BY employee_id, year_month
), pairs AS (
    SELECT m.*, o.rating AS other, datediff('month', o.year_month, m.year_month) AS ago
    FROM months m JOIN months o USING (employee_id)
)
SELECT
    employee_id,
    year_month,
    rating,
    avg(other) FILTER (ago BETWEEN 0 AND 2) AS avg_3_months,
    avg(other) FILTER (ago BETWEEN 0 AND 11) AS avg_12_months,
    count(*) FILTER (ago BETWEEN 0 AND 11)::INT AS months_in_12,
    max(other) FILTER (ago = 12) AS rating_year_before
FROM pairs
GROUP BY employee_id, year_month, rating
