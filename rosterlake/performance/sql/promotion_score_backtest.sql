-- uses: fact_employee_monthly
WITH years AS (
    SELECT
        employee_id,
        year,
        avg(performance_rating) / 5 * 40 + avg(employee_satisfaction) / 10 * 30
            + avg(productivity_index) / 2 * 30 AS score,
        bool_or(promotion_flag) AS promoted
    FROM fact_employee_monthly
    GROUP BY employee_id, year
)
SELECT
    scored.year,
    (floor(round(scored.score, 9) / 5) * 5)::BIGINT AS score_band,
    count(*) AS employees,
    count(*) FILTER (later.promoted) AS promoted_next_year,
    promoted_next_year / count(*) AS promotion_rate
FROM years scored
JOIN years later ON later.employee_id = scored.employee_id AND later.year = scored.year + 1
WHERE scored.score IS NOT NULL
GROUP BY scored.year, score_band
