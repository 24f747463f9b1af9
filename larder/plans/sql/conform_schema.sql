-- The recipe table in the analysis schema.
SELECT id AS recipe_id, name, CAST(minutes AS DOUBLE) AS minutes, CAST(n_steps AS DOUBLE) AS n_steps,
       CAST(n_ingredients AS DOUBLE) AS n_ingredients, ingredients
FROM recipes
