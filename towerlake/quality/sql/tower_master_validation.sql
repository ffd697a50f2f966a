WITH raw AS (FROM bronze_rows), {{gate_steps}},
register AS (SELECT tower_id AS listed_id, nullif(trim(region, ' '), '') AS master_region FROM tower_master)
SELECT coalesce(listed_id, tower) AS tower_id, master_region, count(tower) AS row_count,
    CASE WHEN master_region IS NOT NULL THEN count(*) FILTER (trim(region, ' ') <> master_region) END
        AS mismatched_rows,
    CASE WHEN listed_id IS NULL THEN 'unregistered' WHEN row_count = 0 THEN 'silent'
         WHEN master_region IS NULL THEN 'no_master_region' WHEN mismatched_rows > 0 THEN 'mismatch'
         ELSE 'consistent' END AS status
FROM valid FULL JOIN register ON tower = listed_id
GROUP BY listed_id, tower, master_region
