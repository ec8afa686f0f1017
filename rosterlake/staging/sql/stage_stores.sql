-- uses: missing_markers
SELECT * REPLACE (
    CASE WHEN opening_date ~ '\d{1,2}/\d{1,2}/\d{4}'
        THEN try_strptime(opening_date, '%d/%m/%Y')::DATE END AS opening_date
)
FROM (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing_markers) THEN COLUMNS(*) END
    FROM stores
)
