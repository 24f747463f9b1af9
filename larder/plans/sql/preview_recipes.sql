-- The ten recipe rows with the smallest id.
SELECT * FROM recipes ORDER BY id LIMIT 10
