-- uses: roster, promotion_scores
SELECT
    store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY round(promotion_score, 9) DESC, employee_id)
        ::INT AS place,
    employee_id,
    full_name,
    job_level,
    promotion_score,
    count(*) OVER (PARTITION BY store_id) AS candidates
FROM roster JOIN promotion_scores USING (employee_id)
WHERE is_active AND store_id IS NOT NULL AND promotion_score IS NOT NULL
QUALIFY place <= 3
