-- uses: stage_employees, stage_stores, stage_monthly_performance, stage_role_kpis
-- uses: stage_business_outcomes, roster, store_list
WITH all_rows (table_name, key, content, is_orphan) AS (
    SELECT 'employees', [employee_id], to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no))))::VARCHAR,
        store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_list)
    FROM stage_employees
    UNION ALL
    SELECT 'stores', [store_id], to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no))))::VARCHAR, false
    FROM stage_stores
    UNION ALL
    SELECT 'monthly_performance', [employee_id, year_month::VARCHAR], to_json(t)::VARCHAR,
        employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM roster)
    FROM stage_monthly_performance t
    UNION ALL
    SELECT 'role_kpis', [employee_id, year_month::VARCHAR], to_json(t)::VARCHAR,
        employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM roster)
    FROM stage_role_kpis t
    UNION ALL
    SELECT 'business_outcomes', [store_id, department, year_month::VARCHAR], to_json(t)::VARCHAR,
        store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_list)
    FROM stage_business_outcomes t
), keys AS (
    SELECT
        table_name,
        list_count(key) = len(key) AS is_whole,
        count(*) AS size,
        count(DISTINCT content) AS variants,
        count(*) FILTER (is_orphan) AS orphans
    FROM all_rows
    GROUP BY table_name, key
)
SELECT
    table_name,
    sum(size)::BIGINT AS total_rows,
    coalesce(sum(size) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (is_whole AND size > 1) AS repeated_keys,
    count(*) FILTER (is_whole AND variants > 1) AS conflicting_keys,
    coalesce(max(size) FILTER (is_whole), 0) AS max_rows_per_key,
    sum(orphans)::BIGINT AS orphan_rows
FROM keys
GROUP BY table_name
