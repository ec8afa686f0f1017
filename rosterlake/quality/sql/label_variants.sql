-- uses: stage_employees, stage_stores, stage_role_kpis, stage_business_outcomes
WITH labels AS (
    SELECT 'employees' AS table_name, column_name, "label" FROM stage_employees
        UNPIVOT ("label" FOR column_name IN (department, job_role, job_level, employment_type))
    UNION ALL SELECT 'stores', column_name, "label" FROM stage_stores
        UNPIVOT ("label" FOR column_name IN (city, store_type))
    UNION ALL SELECT 'role_kpis', column_name, "label" FROM stage_role_kpis
        UNPIVOT ("label" FOR column_name IN (kpi_1_name, kpi_2_name, kpi_3_name))
    UNION ALL SELECT 'business_outcomes', column_name, "label" FROM stage_business_outcomes
        UNPIVOT ("label" FOR column_name IN (department))
)
SELECT *, first("label") OVER alike AS usual_label, first(label_rows) OVER alike AS usual_rows
FROM (SELECT *, count(*) AS label_rows FROM labels GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(trim("label", ' '))
    ORDER BY label_rows DESC, "label"
)
QUALIFY "label" <> usual_label
