-- uses: roster
SELECT
    date_trunc('quarter', hire_date)::DATE AS cohort_start,
    horizon_days,
    count(*) AS eligible,
    count(*) FILTER (exit_date IS NULL OR exit_date > hire_date + horizon_days) AS retained,
    retained / eligible AS retention_rate
FROM (SELECT *, unnest([90, 180, 365, 730]) AS horizon_days FROM roster)
WHERE (exit_date IS NULL OR exit_date >= hire_date)
    AND hire_date + horizon_days <= DATE '2025-01-01'
GROUP BY cohort_start, horizon_days
