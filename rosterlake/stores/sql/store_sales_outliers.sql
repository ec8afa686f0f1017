-- uses: stage_business_outcomes
WITH centred AS (
    SELECT store_id, department, year_month, sales_achievement_pct,
        median(sales_achievement_pct) OVER series AS median_pct
    FROM stage_business_outcomes
    WHERE store_id IS NOT NULL AND department IS NOT NULL
        AND year_month IS NOT NULL AND sales_achievement_pct IS NOT NULL
    WINDOW series AS (PARTITION BY store_id, department)
    QUALIFY count(*) OVER series >= 6
), spread AS (
    SELECT *, median(abs(sales_achievement_pct - median_pct))
        OVER (PARTITION BY store_id, department) AS median_deviation
    FROM centred
)
SELECT *, 0.6745 * (sales_achievement_pct - median_pct) / median_deviation AS robust_z
FROM spread
WHERE median_deviation >= 1e-9 AND abs(round(robust_z, 9)) > 3.5
