-- uses: stage_business_outcomes, store_list
SELECT
    store_id,
    year,
    store_name,
    count(*) AS reports,
    max(year_month) AS latest_month,
    coalesce(sum(sales_target), 0)::BIGINT AS total_sales_target,
    coalesce(sum(sales_actual), 0) AS total_sales_actual,
    total_sales_actual / nullif(total_sales_target, 0) * 100 AS achievement_pct
FROM stage_business_outcomes LEFT JOIN store_list USING (store_id)
WHERE store_id IS NOT NULL AND year IS NOT NULL
GROUP BY store_id, year, store_name
