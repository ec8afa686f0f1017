-- uses: stage_monthly_performance, performance_corrections_upsert
WITH original AS (
    SELECT year_month, count(performance_rating) AS ratings, avg(performance_rating) AS mean
    FROM stage_monthly_performance
    GROUP BY year_month
), corrected AS (
    SELECT year_month, count(performance_rating) AS ratings, avg(performance_rating) AS mean,
        count(correction_id) AS corrections
    FROM performance_corrections_upsert
    GROUP BY year_month
)
SELECT
    year_month,
    coalesce(original.ratings, 0) AS ratings_before,
    original.mean AS avg_before,
    coalesce(corrected.ratings, 0) AS ratings_after,
    corrected.mean AS avg_after,
    coalesce(corrections, 0) AS corrected_rows
FROM original FULL JOIN corrected USING (year_month)
WHERE year_month IS NOT NULL
