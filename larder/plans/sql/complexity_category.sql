-- Complexity score and label of every reviewed recipe, no outlier filter.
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
agg AS (
    SELECT recipe_id, count(*) AS interaction_count, avg(rating) AS avg_rating, avg(minutes) AS minutes,
           avg(n_steps) AS n_steps, avg(n_ingredients) AS n_ingredients
    FROM j WHERE recipe_id IS NOT NULL GROUP BY recipe_id
),
scored AS (
    SELECT agg.*, n_steps + 0.5 * n_ingredients AS complexity_score,
           avg_rating / CASE WHEN minutes < 1 THEN 1.0 ELSE minutes END AS efficiency_score
    FROM agg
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
)
SELECT recipe_id, complexity_score, complexity_category FROM report
