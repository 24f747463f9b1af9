-- Distinct raw ingredient tokens by the comma-or-pipe split.
WITH pieces AS (
    SELECT lower(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS t, rid
    FROM (SELECT row_number() OVER () AS rid, ingredients FROM recipes WHERE ingredients IS NOT NULL) x,
         unnest(regexp_split_to_array(ingredients, '[,|]')) AS u(p)
)
SELECT count(DISTINCT t) AS distinct_terms FROM pieces WHERE t <> ''
