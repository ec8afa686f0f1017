-- uses: roster
WITH spells AS (
    SELECT
        department,
        coalesce(exit_date <= DATE '2025-01-01', false) AS ended,
        (if(ended, exit_date, DATE '2025-01-01') - hire_date)::INT AS duration
    FROM roster
    WHERE department IS NOT NULL
        AND hire_date <= DATE '2025-01-01'
        AND (exit_date IS NULL OR exit_date >= hire_date)
), steps AS (
    SELECT
        department,
        duration AS tenure_days,
        (SELECT count(*) FROM spells WHERE department = s.department AND duration >= s.duration)
            AS at_risk,
        count(*) AS exits
    FROM spells s
    WHERE ended
    GROUP BY department, duration
)
SELECT
    *,
    product(1 - exits / at_risk) OVER (PARTITION BY department ORDER BY tenure_days) AS survival
FROM steps
