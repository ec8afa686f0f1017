-- uses: stage_stores
SELECT * FROM stage_stores
