-- uses: stage_employees
SELECT * FROM stage_employees
WHERE row_no IN (SELECT min(row_no) FROM stage_employees GROUP BY employee_id)
    AND employee_id IS NOT NULL
