WITH spellings AS (
    SELECT region, trim(lower(nfc_normalize(region)), ' ' || chr(9) || chr(160)) AS region_family,
        count(*) AS row_count
    FROM bronze_rows
    GROUP BY region
)
SELECT *, (sum(row_count) OVER alike)::BIGINT AS family_rows,
    first(region) OVER (alike ORDER BY row_count DESC, region) AS preferred_spelling
FROM spellings
WHERE region_family <> ''
WINDOW alike AS (PARTITION BY region_family)
QUALIFY count(*) OVER alike > 1
