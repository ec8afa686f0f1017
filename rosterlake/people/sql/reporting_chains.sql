-- uses: chain_steps
SELECT
    employee_id,
    CASE
        WHEN next_id IS NULL THEN 'rooted'
        WHEN loop_start IS NULL THEN 'broken'
        WHEN loop_start = 1 THEN 'in_loop'
        ELSE 'under_loop'
    END AS chain_status,
    if(loop_start IS NULL, reached, list_min(seen[loop_start:])) AS top_id,
    if(loop_start IS NULL, steps, NULL) AS depth
FROM (SELECT *, list_position(seen, next_id) AS loop_start FROM chain_steps)
QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
