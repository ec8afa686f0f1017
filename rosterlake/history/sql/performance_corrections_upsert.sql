-- uses: stage_monthly_performance, winning_corrections
SELECT *, NULL::BIGINT AS correction_id
FROM stage_monthly_performance ANTI JOIN winning_corrections USING (employee_id, year_month)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, withdrawn) FROM winning_corrections WHERE NOT withdrawn
