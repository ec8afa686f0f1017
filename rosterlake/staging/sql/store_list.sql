-- uses: stage_stores
SELECT * FROM stage_stores
WHERE row_no IN (SELECT min(row_no) FROM stage_stores GROUP BY store_id) AND store_id IS NOT NULL
