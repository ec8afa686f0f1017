-- uses: store_list, stage_business_outcomes
WITH located AS (
    SELECT
        store_id,
        radians(city_latitude) AS lat,
        radians(city_longitude) AS lon,
        (
            SELECT sum(sales_actual) / count(DISTINCT year_month) FROM stage_business_outcomes
            WHERE store_id = s.store_id AND year_month IS NOT NULL AND sales_actual IS NOT NULL
        ) AS monthly_sales
    FROM store_list s
    WHERE city_latitude BETWEEN -90 AND 90 AND city_longitude BETWEEN -180 AND 180
)
SELECT
    a.store_id,
    a.monthly_sales,
    count(b.store_id) AS neighbours,
    avg(b.monthly_sales) AS neighbour_avg_sales,
    a.monthly_sales / nullif(neighbour_avg_sales, 0) AS sales_index
FROM located a
LEFT JOIN located b ON a.store_id <> b.store_id AND 50 >= 2 * 6371 * asin(least(1, sqrt(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
)))
GROUP BY a.store_id, a.monthly_sales
