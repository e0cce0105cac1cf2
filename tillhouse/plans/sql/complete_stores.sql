-- Staged stores that have everything a store needs, apart from an id.
SELECT * FROM stg_stores
WHERE store_code IS NOT NULL AND store_name IS NOT NULL AND city IS NOT NULL
  AND province IS NOT NULL AND region IS NOT NULL
