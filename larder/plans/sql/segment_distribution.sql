-- Recipes, share and count range of each popularity segment.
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
t AS (
    SELECT quantile_cont(interaction_count, [0.25, 0.75, 0.95]) AS p FROM agg
), seg AS (
    SELECT agg.*,
           CASE WHEN interaction_count <= p[1] THEN 'Low' WHEN interaction_count <= p[2] THEN 'Medium'
                WHEN interaction_count <= p[3] THEN 'High' ELSE 'Viral' END AS popularity_segment
    FROM agg, t
),
labels AS (SELECT * FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2), ('Viral', 3)) AS l(popularity_segment, o)),
counts AS (SELECT popularity_segment, count(*) AS recipes FROM seg GROUP BY popularity_segment),
total AS (SELECT count(*) AS n FROM seg)
SELECT l.popularity_segment, coalesce(c.recipes, 0) AS recipes,
       CASE WHEN total.n > 0 THEN 100.0 * coalesce(c.recipes, 0) / total.n ELSE 0.0 END AS share_pct,
       CASE l.o WHEN 0 THEN 1 WHEN 1 THEN CAST(floor(p[1]) AS BIGINT) + 1 WHEN 2 THEN CAST(floor(p[2]) AS BIGINT) + 1
                ELSE CAST(floor(p[3]) AS BIGINT) + 1 END AS range_low,
       CASE l.o WHEN 0 THEN CAST(floor(p[1]) AS BIGINT) WHEN 1 THEN CAST(floor(p[2]) AS BIGINT)
                WHEN 2 THEN CAST(floor(p[3]) AS BIGINT) END AS range_high
FROM labels l LEFT JOIN counts c ON c.popularity_segment = l.popularity_segment, total, t
