-- Recipes and mean rating per label of every category and segment column of the report.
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
scored AS (
    SELECT seg.*, n_steps + 0.5 * n_ingredients AS complexity_score,
           avg_rating / CASE WHEN minutes < 1 THEN 1.0 ELSE minutes END AS efficiency_score
    FROM seg
), cuts AS (
    SELECT quantile_cont(complexity_score, [0.33, 0.67]) AS c, quantile_cont(efficiency_score, [0.25, 0.75]) AS e
    FROM scored
), report AS (
    SELECT scored.*,
           CASE WHEN complexity_score IS NULL THEN 'Unknown' WHEN complexity_score <= c[1] THEN 'Simple'
                WHEN complexity_score <= c[2] THEN 'Moderate' ELSE 'Complex' END AS complexity_category,
           CASE WHEN minutes IS NULL THEN 'Unknown' WHEN minutes <= 15 THEN 'Express' WHEN minutes <= 45 THEN 'Normal'
                WHEN minutes <= 120 THEN 'Long' ELSE 'Marathon' END AS duration_category,
           CASE WHEN efficiency_score IS NULL THEN 'Unknown' WHEN efficiency_score <= e[1] THEN 'Low Efficiency'
                WHEN efficiency_score <= e[2] THEN 'Medium Efficiency' ELSE 'High Efficiency' END AS efficiency_category,
           CASE WHEN n_ingredients IS NULL THEN 'Unknown' WHEN n_ingredients <= 5 THEN 'Minimal'
                WHEN n_ingredients <= 10 THEN 'Standard' WHEN n_ingredients <= 15 THEN 'Rich'
                ELSE 'Elaborate' END AS recipe_size_category
    FROM scored, cuts
),
long AS (
    UNPIVOT (SELECT avg_rating, complexity_category, duration_category, efficiency_category, recipe_size_category, popularity_segment FROM report)
    ON complexity_category, duration_category, efficiency_category, recipe_size_category, popularity_segment
    INTO NAME dimension VALUE label
)
SELECT dimension, label, count(*) AS recipes, round_even(avg(avg_rating), 2) AS mean_rating FROM long GROUP BY dimension, label
