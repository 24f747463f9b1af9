-- Box-plot figures of mean rating per popularity segment.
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
vals AS (SELECT popularity_segment, avg_rating AS v FROM seg WHERE avg_rating IS NOT NULL),
qs AS (SELECT popularity_segment, count(*) AS n, quantile_cont(v, [0.25, 0.5, 0.75]) AS qq FROM vals GROUP BY popularity_segment),
b AS (SELECT popularity_segment, n, qq[1] AS q1, qq[2] AS median, qq[3] AS q3,
             qq[1] - 1.5 * (qq[3] - qq[1]) AS lo, qq[3] + 1.5 * (qq[3] - qq[1]) AS hi FROM qs),
wk AS (SELECT b.popularity_segment, min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high
       FROM vals JOIN b ON b.popularity_segment = vals.popularity_segment GROUP BY b.popularity_segment),
o AS (SELECT wk.popularity_segment, count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS outliers
      FROM vals JOIN wk ON wk.popularity_segment = vals.popularity_segment GROUP BY wk.popularity_segment)
SELECT b.popularity_segment, n, q1, median, q3, whisker_low, whisker_high, outliers FROM b JOIN wk USING (popularity_segment) JOIN o USING (popularity_segment)
