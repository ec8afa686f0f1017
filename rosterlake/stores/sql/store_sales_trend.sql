-- uses: stage_business_outcomes
WITH calendar AS (
    SELECT store_id,
        unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE
            AS year_month
    FROM stage_business_outcomes
    WHERE store_id IS NOT NULL
    GROUP BY store_id
), months AS (
    SELECT
        store_id,
        year_month,
        count(o.year) > 0 AS reported,
        coalesce(sum(o.sales_actual), 0) AS sales_actual,
        coalesce(sum(o.sales_target), 0)::BIGINT AS sales_target
    FROM calendar LEFT JOIN stage_business_outcomes o USING (store_id, year_month)
    GROUP BY store_id, year_month
), runs AS (
    SELECT *, round(sales_actual, 2) < sales_target AS below,
        count(*) FILTER (NOT below) OVER (PARTITION BY store_id ORDER BY year_month) AS run
    FROM months
)
SELECT
    * EXCLUDE (below, run),
    sum(sales_actual) OVER this_year AS ytd_sales,
    ytd_sales / nullif(sum(sales_target) OVER this_year, 0) * 100 AS ytd_achievement_pct,
    lag(sales_actual, 12) OVER (PARTITION BY store_id ORDER BY year_month) AS sales_year_before,
    count(*) FILTER (below) OVER (PARTITION BY store_id, run ORDER BY year_month)::INT
        AS months_below_target
FROM runs
WINDOW this_year AS (PARTITION BY store_id, year(year_month) ORDER BY year_month)
