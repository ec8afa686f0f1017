-- uses: employee_job_history
WITH RECURSIVE moves AS (
    SELECT earlier.store_id AS a, later.store_id AS b
    FROM employee_job_history earlier
    JOIN employee_job_history later
        ON earlier.employee_id = later.employee_id AND earlier.valid_to = later.valid_from
    WHERE earlier.store_id <> later.store_id
), reachable (store_id, other) AS (
    SELECT store_id, store_id FROM employee_job_history WHERE store_id IS NOT NULL
    UNION
    SELECT store_id, b
    FROM reachable JOIN (SELECT a, b FROM moves UNION SELECT b, a FROM moves) ON a = other
)
SELECT
    store_id,
    min(other) AS network_id,
    count(DISTINCT other) AS network_stores,
    count(moves.a) AS network_moves
FROM reachable LEFT JOIN moves ON moves.a = other
GROUP BY store_id
