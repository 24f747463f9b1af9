-- Per recipe review count, mean rating and mean features over all joined reviews, no filter.
WITH r AS (
    SELECT id, CAST(minutes AS DOUBLE) AS minutes, CAST(n_steps AS DOUBLE) AS n_steps,
           CAST(n_ingredients AS DOUBLE) AS n_ingredients
    FROM recipes
), j AS (
    SELECT i.recipe_id, CAST(i.rating AS DOUBLE) AS rating, r.minutes, r.n_steps, r.n_ingredients
    FROM interactions i LEFT JOIN r ON r.id = i.recipe_id
)
SELECT recipe_id, count(*) AS interaction_count, avg(rating) AS avg_rating, avg(minutes) AS minutes,
       avg(n_steps) AS n_steps, avg(n_ingredients) AS n_ingredients
FROM j WHERE recipe_id IS NOT NULL GROUP BY recipe_id
