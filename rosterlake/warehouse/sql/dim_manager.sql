-- uses: stage_employees
SELECT manager_id, manager_name, manager_status, department
FROM stage_employees
WHERE row_no IN (SELECT min(row_no) FROM stage_employees GROUP BY manager_id)
    AND manager_id IS NOT NULL
