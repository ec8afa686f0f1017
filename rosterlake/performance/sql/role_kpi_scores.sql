-- uses: stage_role_kpis, roster
WITH readings (employee_id, year, kpi_name, value) AS (
    SELECT employee_id, year, kpi_1_name, kpi_1_value FROM stage_role_kpis
    UNION ALL SELECT employee_id, year, kpi_2_name, kpi_2_value FROM stage_role_kpis
    UNION ALL SELECT employee_id, year, kpi_3_name, kpi_3_value FROM stage_role_kpis
), results AS (
    SELECT employee_id, year, kpi_name, job_role, count(*) AS readings, avg(value) AS avg_value
    FROM readings JOIN roster USING (employee_id)
    WHERE year IS NOT NULL AND kpi_name IS NOT NULL AND value IS NOT NULL AND job_role IS NOT NULL
    GROUP BY employee_id, year, kpi_name, job_role
)
SELECT
    *,
    count(*) OVER same_role AS peers,
    avg(avg_value) OVER same_role AS peer_avg,
    CASE WHEN stddev_samp(avg_value) OVER same_role >= 1e-9
        THEN (avg_value - peer_avg) / stddev_samp(avg_value) OVER same_role END AS z_score
FROM results
WINDOW same_role AS (PARTITION BY job_role, year, kpi_name)
