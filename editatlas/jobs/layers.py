"""Add or replace a boundary layer and spatially join stored articles, without loading a dump."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from editatlas.operators import edits, geotags
from editatlas.operators.containment import ShapeIndex
from editatlas.sources.boundaries import (
    fix_country_codes,
    parse_layer,
    read_numbered_features,
)
from editatlas.storage import layout
from editatlas.storage.store import Store

RELEASED_LAYERS = {
    "countries": (layout.COUNTRIES, layout.ARTICLE_COUNTRY),
    "provinces": (layout.PROVINCES, layout.ARTICLE_PROVINCE),
}


def add_layer(
    store: Store, name: str, path: str, attributes: str, number_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write a GeoJSON layer and its article-to-feature mapping, overwriting any layer of that name.

    Returns both tables. See ``read_numbered_features`` for how attributes and ids are handled.
    """
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise ValueError(
            f"{name!r} is no name for a layer: use letters, digits and underscores"
        )
    features_df = parse_layer(
        read_numbered_features(store.spark, path, attributes, number_by)
    )
    layer_table, placement_table = layout.custom_layer_tables(name, attributes)
    update = store.update()
    layer_df = update.write(layer_table, features_df)
    placements_df = update.write(
        placement_table, _spatial_join_articles(store, layer_df)
    )
    update.commit()
    return layer_df, placements_df


def replace_layer(store: Store, name: str, features_df: DataFrame) -> None:
    """Overwrite the countries or provinces with parsed features and refresh downstream tables."""
    layer_table, placement_table = RELEASED_LAYERS[name]
    update = store.update()
    layer_df = update.write(
        layer_table,
        fix_country_codes(features_df) if name == "countries" else features_df,
    )
    placements_df = update.write(
        placement_table, _spatial_join_articles(store, layer_df)
    )
    if name == "countries":
        edits_df = edits.country_anon_edits(
            store.read(layout.ARTICLE_ANON_EDITS), placements_df
        )
        update.write(layout.COUNTRY_ANON_EDITS, edits_df)
    update.commit()


def _spatial_join_articles(store: Store, layer_df: DataFrame) -> DataFrame:
    return geotags.place_articles(
        store.read(layout.ARTICLE_GEOTAG_PRIMARY), ShapeIndex(layer_df)
    )
