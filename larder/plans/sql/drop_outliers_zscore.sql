-- Enriched reviews without rows more than 3 sample deviations from a feature's mean.
WITH r AS (
    SELECT id, name, CAST(minutes AS DOUBLE) AS minutes, CAST(n_steps AS DOUBLE) AS n_steps,
           CAST(n_ingredients AS DOUBLE) AS n_ingredients
    FROM recipes
),
j AS (
    SELECT i.user_id, i.recipe_id, i.date, CAST(i.rating AS DOUBLE) AS rating, i.review,
           r.name, r.minutes, r.n_steps, r.n_ingredients
    FROM interactions i LEFT JOIN r ON r.id = i.recipe_id
),
z AS (
    SELECT avg(minutes) AS m_minutes, stddev_samp(minutes) AS s_minutes, avg(n_steps) AS m_n_steps,
           stddev_samp(n_steps) AS s_n_steps, avg(n_ingredients) AS m_n_ingredients,
           stddev_samp(n_ingredients) AS s_n_ingredients, avg(rating) AS m_rating, stddev_samp(rating) AS s_rating
    FROM j
)
SELECT j.user_id, j.recipe_id, j.date, j.rating, j.review, j.name, j.minutes, j.n_steps, j.n_ingredients FROM j, z WHERE NOT (coalesce(abs(j.minutes - z.m_minutes) / nullif(z.s_minutes, 0) > 3, false) OR coalesce(abs(j.n_steps - z.m_n_steps) / nullif(z.s_n_steps, 0) > 3, false) OR coalesce(abs(j.n_ingredients - z.m_n_ingredients) / nullif(z.s_n_ingredients, 0) > 3, false) OR coalesce(abs(j.rating - z.m_rating) / nullif(z.s_rating, 0) > 3, false))
