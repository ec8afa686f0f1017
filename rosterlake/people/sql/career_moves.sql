-- uses: employee_job_history
WITH moves AS (
    SELECT
        earlier.job_role AS from_role,
        later.job_role AS to_role,
        later.valid_from - (
            SELECT coalesce(
                max(valid_to) FILTER (NOT is_active OR job_role IS DISTINCT FROM earlier.job_role),
                min(valid_from)
            )
            FROM employee_job_history
            WHERE employee_id = later.employee_id AND valid_from < later.valid_from
        ) AS days_in_role,
        CASE WHEN earlier.base_salary_annual > 0 AND later.base_salary_annual > 0
            THEN later.base_salary_annual / earlier.base_salary_annual END AS pay_ratio
    FROM employee_job_history earlier
    JOIN employee_job_history later
        ON earlier.employee_id = later.employee_id AND earlier.valid_to = later.valid_from
    WHERE earlier.is_active AND later.is_active AND earlier.job_role <> later.job_role
)
SELECT
    from_role,
    to_role,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_role) AS share_of_origin,
    median(days_in_role) AS median_days_in_role,
    avg(pay_ratio) AS avg_pay_ratio
FROM moves
GROUP BY from_role, to_role
