-- uses: missing_markers
WITH cleaned AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing_markers) THEN COLUMNS(*) END
    FROM performance_corrections
), typed AS (
    SELECT * REPLACE (
        CASE WHEN year_month ~ '\d{4}-\d{1,2}'
            THEN try_strptime(year_month, '%Y-%m')::DATE END AS year_month,
        (lower(trim(promotion_flag, ' ')) IN ('false', 'f', 'no', 'n')
            OR try_cast(promotion_flag AS DOUBLE) = 0) IS NOT TRUE AS promotion_flag,
        (lower(trim(salary_increase_flag, ' ')) IN ('false', 'f', 'no', 'n')
            OR try_cast(salary_increase_flag AS DOUBLE) = 0) IS NOT TRUE AS salary_increase_flag
    )
    FROM cleaned
)
SELECT *, year(year_month)::INT AS year, month(year_month)::INT AS month
FROM typed
WHERE employee_id IS NOT NULL AND year_month IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_id, year_month ORDER BY received_at DESC, correction_id DESC
)
