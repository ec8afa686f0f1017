-- uses: promotion_scores, stage_employees
SELECT
    s.* REPLACE (round_even(round(promotion_score * 100, 7), 0) / 100 AS promotion_score),
    full_name, department, job_role, job_level, base_salary_annual
FROM promotion_scores s JOIN stage_employees USING (employee_id)
WHERE is_active
