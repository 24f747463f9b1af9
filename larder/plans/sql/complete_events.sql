-- Reviews with a valid date and a rating, the date parsed.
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
)
SELECT user_id, recipe_id, ts, rating FROM complete
