WITH kept AS (
    SELECT * FROM employee_changes
    WHERE employee_id NOT IN (SELECT employee_id FROM employee_changes WHERE change_type = 'erase')
), months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(effective_date)), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH
    ))::DATE AS year_month
    FROM kept
), states AS (
    SELECT year_month, employee_id, hindsight, department, change_type
    FROM months, kept, (VALUES (false), (true)) AS views (hindsight)
    WHERE effective_date <= last_day(year_month)
        AND (hindsight OR recorded_at::DATE <= last_day(year_month))
    QUALIFY row_number() OVER (
        PARTITION BY year_month, employee_id, hindsight
        ORDER BY effective_date DESC, recorded_at DESC, change_id DESC
    ) = 1
), counted AS (
    SELECT year_month, department, bool_or(NOT hindsight) AS reported, bool_or(hindsight) AS restated
    FROM states
    WHERE change_type <> 'exit'
    GROUP BY year_month, department, employee_id
)
SELECT year_month, department,
    count(*) FILTER (reported) AS reported_headcount,
    count(*) FILTER (restated) AS restated_headcount,
    count(*) FILTER (NOT reported) AS added,
    count(*) FILTER (NOT restated) AS removed
FROM counted
GROUP BY ALL
