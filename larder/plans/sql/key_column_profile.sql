-- Headline figures of the recipe table.
SELECT count(ingredients) AS with_ingredients, count(DISTINCT name) AS distinct_names, avg(minutes) AS mean_minutes,
       avg(n_steps) AS mean_n_steps
FROM recipes
