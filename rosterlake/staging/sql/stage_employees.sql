-- uses: missing_markers
WITH cleaned AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing_markers) THEN COLUMNS(*) END
    FROM employees
), dated AS (
    SELECT * REPLACE (
        CASE WHEN hire_date ~ '\d{1,2}/\d{1,2}/\d{4}'
            THEN try_strptime(hire_date, '%d/%m/%Y')::DATE END AS hire_date,
        CASE WHEN exit_date ~ '\d{1,2}/\d{1,2}/\d{4}'
            THEN try_strptime(exit_date, '%d/%m/%Y')::DATE END AS exit_date
    )
    FROM cleaned
)
SELECT
    *,
    exit_date IS NULL AS is_active,
    (coalesce(exit_date, DATE '2025-01-01') - hire_date)::INT AS tenure_days,
    CASE
        WHEN age < 0 THEN NULL
        WHEN age < 25 THEN '<25'
        WHEN age < 35 THEN '25-34'
        WHEN age < 45 THEN '35-44'
        WHEN age < 55 THEN '45-54'
        WHEN age < 100 THEN '55+'
    END AS age_band
FROM dated
