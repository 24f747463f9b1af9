-- Filtered per-recipe aggregate with recipe names.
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
q AS (
    SELECT quantile_cont(minutes, [0.25, 0.75]) AS qm, quantile_cont(n_steps, [0.25, 0.75]) AS qs,
           quantile_cont(n_ingredients, [0.25, 0.75]) AS qi, quantile_cont(rating, [0.25, 0.75]) AS qr
    FROM j
), kept AS (
    SELECT j.* FROM j, q
    WHERE NOT (coalesce(j.minutes < qm[1] - 1.5 * (qm[2] - qm[1]) OR j.minutes > qm[2] + 1.5 * (qm[2] - qm[1]), false)
            OR coalesce(j.n_steps < qs[1] - 1.5 * (qs[2] - qs[1]) OR j.n_steps > qs[2] + 1.5 * (qs[2] - qs[1]), false)
            OR coalesce(j.n_ingredients < qi[1] - 1.5 * (qi[2] - qi[1]) OR j.n_ingredients > qi[2] + 1.5 * (qi[2] - qi[1]), false)
            OR coalesce(j.rating < qr[1] - 1.5 * (qr[2] - qr[1]) OR j.rating > qr[2] + 1.5 * (qr[2] - qr[1]), false))
),
agg AS (
    SELECT recipe_id, count(*) AS interaction_count, avg(rating) AS avg_rating, avg(minutes) AS minutes,
           avg(n_steps) AS n_steps, avg(n_ingredients) AS n_ingredients
    FROM kept WHERE recipe_id IS NOT NULL GROUP BY recipe_id
),
names AS (SELECT id AS recipe_id, max(name) AS name FROM recipes WHERE id IS NOT NULL GROUP BY id)
SELECT agg.recipe_id, interaction_count, avg_rating, names.name FROM agg LEFT JOIN names ON names.recipe_id = agg.recipe_id
