-- Running review count and mean rating per recipe and observed day.
WITH ev AS (
    SELECT user_id, recipe_id, CAST(rating AS DOUBLE) AS rating,
           regexp_replace(date, '^\s+|\s+$', '', 'g') AS ds
    FROM interactions
), ce AS (
    SELECT user_id, recipe_id,
           CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ds, '%Y-%m-%d')
                WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(ds, '%Y-%m-%d %H:%M:%S') END AS ts,
           rating
    FROM ev
), complete AS (
    SELECT user_id, recipe_id, ts, rating FROM ce WHERE ts IS NOT NULL AND rating IS NOT NULL
),
first AS (
    SELECT recipe_id, min(ts) AS first_ts FROM complete WHERE recipe_id IS NOT NULL GROUP BY recipe_id
), days AS (
    SELECT c.recipe_id, c.ts, c.rating, CAST(floor((epoch(c.ts) - epoch(f.first_ts)) / 86400) AS BIGINT) AS days
    FROM complete c JOIN first f ON f.recipe_id = c.recipe_id
),
daily AS (
    SELECT recipe_id, days, count(*) AS n, sum(rating) AS s FROM days GROUP BY recipe_id, days
), cum AS (
    SELECT recipe_id, days,
           sum(n) OVER (PARTITION BY recipe_id ORDER BY days ROWS UNBOUNDED PRECEDING) AS cumulative_interactions,
           sum(s) OVER (PARTITION BY recipe_id ORDER BY days ROWS UNBOUNDED PRECEDING)
             / sum(n) OVER (PARTITION BY recipe_id ORDER BY days ROWS UNBOUNDED PRECEDING) AS cumulative_avg_rating
    FROM daily
)
SELECT * FROM cum
