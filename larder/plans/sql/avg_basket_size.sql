-- Mean raw ingredient tokens per recipe with a list.
WITH pieces AS (
    SELECT lower(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS t, rid
    FROM (SELECT row_number() OVER () AS rid, ingredients FROM recipes WHERE ingredients IS NOT NULL) x,
         unnest(regexp_split_to_array(ingredients, '[,|]')) AS u(p)
),
per AS (SELECT rid, count(*) FILTER (WHERE t <> '') AS k FROM pieces GROUP BY rid)
SELECT avg(k) AS avg_items FROM per
