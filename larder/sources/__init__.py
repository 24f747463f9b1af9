"""Readers and writers for the recipe tables."""

from larder.sources.tables import (
    INTERACTIONS_SCHEMA, RECIPES_SCHEMA, RECIPE_UPLOAD_SCHEMA, SEARCH_TERMS_SCHEMA, WATCHLIST_SCHEMA,
    read_interactions, read_recipe_upload, read_recipes, read_search_terms, read_table, read_watchlist,
    standardize_columns, table_path,
)
