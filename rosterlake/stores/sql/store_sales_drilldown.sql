-- uses: stage_business_outcomes, store_list
SELECT
    quarter_start,
    (3 - grouping(city) - grouping(store_id) - grouping(department))::INT AS depth,
    city, store_id, department,
    count(DISTINCT store_id) AS stores,
    coalesce(sum(target), 0)::BIGINT AS sales_target,
    coalesce(sum(actual), 0) AS sales_actual,
    sales_actual / nullif(sales_target, 0) * 100 AS achievement_pct
FROM (
    SELECT date_trunc('quarter', year_month)::DATE AS quarter_start, city, store_id, department,
        sales_target AS target, sales_actual AS actual
    FROM stage_business_outcomes LEFT JOIN store_list USING (store_id)
    WHERE store_id IS NOT NULL AND year_month IS NOT NULL
)
GROUP BY quarter_start, ROLLUP (city, store_id, department)
