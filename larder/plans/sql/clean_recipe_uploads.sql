-- Valid upload rows, typed.
WITH u AS (
    SELECT upload_id, recipe_id AS recipe_id_text,
           CASE WHEN regexp_replace(recipe_id, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(recipe_id, '^\s+|\s+$', '', 'g') END AS rid,
           CASE WHEN regexp_replace(recipe_name, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(recipe_name, '^\s+|\s+$', '', 'g') END AS recipe_name,
           CASE WHEN regexp_replace(minutes, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(minutes, '^\s+|\s+$', '', 'g') END AS m,
           CASE WHEN regexp_replace(n_steps, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(n_steps, '^\s+|\s+$', '', 'g') END AS s,
           CASE WHEN regexp_replace(n_ingredients, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(n_ingredients, '^\s+|\s+$', '', 'g') END AS g,
           CASE WHEN regexp_replace(ingredients, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(ingredients, '^\s+|\s+$', '', 'g') END AS ingredients,
           CASE WHEN regexp_replace(submitted, '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE regexp_replace(submitted, '^\s+|\s+$', '', 'g') END AS sub,
           uploaded_at
    FROM recipe_upload
), v AS (
    SELECT u.*,
           CASE WHEN rid IS NULL OR NOT regexp_full_match(rid, '[0-9]+') OR TRY_CAST(rid AS BIGINT) IS NULL THEN 'bad_recipe_id'
                WHEN m IS NOT NULL AND (NOT regexp_full_match(m, '[0-9]+') OR TRY_CAST(m AS BIGINT) IS NULL) THEN 'bad_minutes'
                WHEN s IS NOT NULL AND (NOT regexp_full_match(s, '[0-9]+') OR TRY_CAST(s AS BIGINT) IS NULL) THEN 'bad_n_steps'
                WHEN g IS NOT NULL AND (NOT regexp_full_match(g, '[0-9]+') OR TRY_CAST(g AS BIGINT) IS NULL) THEN 'bad_n_ingredients'
           END AS reason
    FROM u
)
SELECT upload_id, CAST(rid AS BIGINT) AS recipe_id, recipe_name, CAST(m AS BIGINT) AS minutes, CAST(s AS BIGINT) AS n_steps,
       CAST(g AS BIGINT) AS n_ingredients, ingredients,
       CASE WHEN regexp_full_match(sub, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sub, '%Y-%m-%d') AS DATE) END AS submitted,
       uploaded_at
FROM v WHERE reason IS NULL
