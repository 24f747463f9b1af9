-- Popularity segment of every reviewed recipe from the unfiltered aggregate.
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
t AS (
    SELECT quantile_cont(interaction_count, [0.25, 0.75, 0.95]) AS p FROM agg
), seg AS (
    SELECT agg.*,
           CASE WHEN interaction_count <= p[1] THEN 'Low' WHEN interaction_count <= p[2] THEN 'Medium'
                WHEN interaction_count <= p[3] THEN 'High' ELSE 'Viral' END AS popularity_segment
    FROM agg, t
)
SELECT recipe_id, interaction_count, popularity_segment FROM seg
