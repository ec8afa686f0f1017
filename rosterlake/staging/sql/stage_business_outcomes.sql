-- uses: missing_markers
WITH cleaned AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing_markers) THEN COLUMNS(*) END
    FROM business_outcomes
), typed AS (
    SELECT * REPLACE (
        CASE WHEN year_month ~ '\d{4}-\d{1,2}'
            THEN try_strptime(year_month, '%Y-%m')::DATE END AS year_month
    )
    FROM cleaned
)
SELECT
    *,
    year(year_month)::INT AS year,
    month(year_month)::INT AS month,
    round_even(sales_actual / nullif(sales_target, 0) * 100 * 100, 0) / 100 AS sales_achievement_pct
FROM typed
