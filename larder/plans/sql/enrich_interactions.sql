-- Every review joined to its recipe's name and features, no filter.
WITH r AS (
    SELECT id, name, CAST(minutes AS DOUBLE) AS minutes, CAST(n_steps AS DOUBLE) AS n_steps,
           CAST(n_ingredients AS DOUBLE) AS n_ingredients
    FROM recipes
),
j AS (
    SELECT i.user_id, i.recipe_id, i.date, CAST(i.rating AS DOUBLE) AS rating, i.review,
           r.name, r.minutes, r.n_steps, r.n_ingredients
    FROM interactions i LEFT JOIN r ON r.id = i.recipe_id
)
SELECT user_id, recipe_id, date, rating, review, name, minutes, n_steps, n_ingredients FROM j
