-- Every raw review of a watched recipe.
SELECT * FROM interactions WHERE recipe_id IN (SELECT recipe_id FROM watchlist)
