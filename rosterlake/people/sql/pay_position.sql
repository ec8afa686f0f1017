-- uses: roster
SELECT
    employee_id, job_level, department, base_salary_annual,
    count(*) OVER same_job AS peers,
    median(base_salary_annual) OVER same_job AS peer_median,
    base_salary_annual / peer_median AS compa_ratio,
    percent_rank() OVER (same_job ORDER BY base_salary_annual) AS share_paid_less
FROM roster
WHERE is_active AND job_level IS NOT NULL AND department IS NOT NULL AND base_salary_annual > 0
WINDOW same_job AS (PARTITION BY job_level, department)
