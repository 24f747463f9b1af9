-- First and last review, lifetime, count, mean rating and rate per recipe.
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
s AS (SELECT recipe_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS interactions, avg(rating) AS mean_rating
           FROM complete WHERE recipe_id IS NOT NULL GROUP BY recipe_id)
SELECT recipe_id, first_ts, last_ts, CAST(floor((epoch(last_ts) - epoch(first_ts)) / 86400) AS BIGINT) AS lifetime_days, interactions, mean_rating, interactions / greatest(floor((epoch(last_ts) - epoch(first_ts)) / 86400), 1) AS per_day FROM s
