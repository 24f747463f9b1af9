-- Raw review count, mean rating and name of each watched recipe.
WITH names AS (SELECT id AS recipe_id, max(name) AS name FROM recipes WHERE id IS NOT NULL GROUP BY id),
ids AS (SELECT DISTINCT recipe_id FROM watchlist WHERE recipe_id IS NOT NULL),
st AS (SELECT recipe_id, count(*) AS raw_count, avg(CAST(rating AS DOUBLE)) AS mean_rating FROM interactions WHERE recipe_id IN (SELECT recipe_id FROM ids) GROUP BY recipe_id)
SELECT ids.recipe_id, coalesce(st.raw_count, 0) AS raw_count, st.mean_rating, names.name FROM ids LEFT JOIN st USING (recipe_id) LEFT JOIN names USING (recipe_id)
