-- uses: roster
-- Every employee with each person on their chain of managers, themselves at step 0.
WITH RECURSIVE walk AS (
    SELECT employee_id, employee_id AS reached, manager_id AS next_id, [employee_id] AS seen
    FROM roster
    UNION ALL
    SELECT walk.employee_id, boss.employee_id, boss.manager_id, list_append(seen, boss.employee_id)
    FROM walk JOIN roster boss ON boss.employee_id = next_id
    WHERE NOT list_contains(seen, boss.employee_id)
)
SELECT *, (len(seen) - 1)::INT AS steps FROM walk
