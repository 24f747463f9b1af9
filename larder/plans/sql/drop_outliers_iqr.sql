-- Enriched reviews kept by the quartile outlier filter at k = 10.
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
    WHERE NOT (coalesce(j.minutes < qm[1] - 10 * (qm[2] - qm[1]) OR j.minutes > qm[2] + 10 * (qm[2] - qm[1]), false)
            OR coalesce(j.n_steps < qs[1] - 10 * (qs[2] - qs[1]) OR j.n_steps > qs[2] + 10 * (qs[2] - qs[1]), false)
            OR coalesce(j.n_ingredients < qi[1] - 10 * (qi[2] - qi[1]) OR j.n_ingredients > qi[2] + 10 * (qi[2] - qi[1]), false)
            OR coalesce(j.rating < qr[1] - 10 * (qr[2] - qr[1]) OR j.rating > qr[2] + 10 * (qr[2] - qr[1]), false))
)
SELECT user_id, recipe_id, date, rating, review, name, minutes, n_steps, n_ingredients FROM kept
