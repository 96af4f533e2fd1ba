"""Core DataFrames shared by the named queries, loaded from input tables or a store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.literals import empty_table
from editatlas.operators import PAGE_KEYS, controversy, edits, geotags, reverts
from editatlas.operators.containment import HEXAGON_BAND_DEGREES, ShapeIndex
from editatlas.operators.geoip import IpCountryMap
from editatlas.runtime import run_concurrently, materialize, resolve_output_folder
from editatlas.sources.boundaries import fix_country_codes, parse_layer
from editatlas.sources.ip_blocks import parse_networks
from editatlas.sources.tables import SCHEMAS, distinct_revisions, read_table
from editatlas.storage import layout
from editatlas.storage.store import Store


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open a dataset from a directory containing either input tables or a store."""
    store = Store(spark, data_dir)
    return (
        StoredDataset(store)
        if store.has(layout.REVISIONS)
        else Dataset(spark, data_dir)
    )


def output_store(spark: SparkSession, out_dir: str | None) -> Store:
    """Return the output store at ``out_dir``, defaulting to a new one in the shared directory."""
    return Store(spark, resolve_output_folder(spark, out_dir, "store"))


class Dataset:
    """Provide access to the input tables and the DataFrames derived from them.

    Methods return lazy DataFrames. Properties are computed on first access and cached per instance.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = data_dir

    def prepare(self, *properties: str) -> Dataset:
        """Compute and cache independent properties concurrently."""
        run_concurrently(
            self.spark, *[lambda name=name: getattr(self, name) for name in properties]
        )
        return self

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self._folder, name)

    def records(self) -> DataFrame:
        """Return the raw revision records, including duplicates."""
        return self.table("revision_history")

    def revisions(self, *columns: str) -> DataFrame:
        """Return deduplicated revisions with their key columns and ``columns``."""
        return distinct_revisions(self.records(), *columns)

    def ip_ranges(self) -> DataFrame:
        return parse_networks(self.table("ip_blocks"))

    @cached_property
    def ip_map(self) -> IpCountryMap:
        return IpCountryMap(self.ip_ranges())

    def located_revisions(self, *columns: str) -> DataFrame:
        """Return deduplicated revisions with ``ns``, ``contributor``, ``iso2`` and ``columns``."""
        base_columns = ["wiki", "ns", "page", "revision", "contributor"]
        geolocated = self.ip_map.locate(
            self.records().select(*base_columns, "ip", *columns)
        )
        return geolocated.select(*base_columns, "iso2", *columns)

    def page_stats(self) -> DataFrame:
        return edits.page_stats(self.revisions("ns", "ts"))

    def first_edits(self) -> DataFrame:
        """Return ``page_stats`` without revision counts, which avoids deduplication."""
        return edits.page_stats(self.records()).drop("num_revisions")

    def articles(self) -> DataFrame:
        return edits.articles(self.records())

    def reg_edits(self) -> DataFrame:
        return edits.article_reg_edits(self.revisions("ns", "contributor"))

    def anon_edits(self) -> DataFrame:
        return edits.article_anon_edits(self.located_revisions())

    def country_anon_edits(self) -> DataFrame:
        self.prepare("ip_map", "article_country")
        return edits.country_anon_edits(self.anon_edits(), self.article_country)

    def countries(self) -> DataFrame:
        """Return country attributes with corrected country codes."""
        return fix_country_codes(self.table("countries").drop("geojson"))

    def layer(self, name: str) -> DataFrame:
        """Return a boundary layer with parsed geometries."""
        return parse_layer(self.table(name))

    @cached_property
    def country_index(self) -> ShapeIndex:
        return ShapeIndex(self.layer("countries"))

    def primary_tags(self, *attributes: str) -> DataFrame:
        """Return each article's primary geotag.

        Tags are selected before the join to reduce its input to one row per page.
        """
        page_tags = geotags.primary_tags(
            geotags.select_earth_tags(self.table("geo_tags"), attributes)
        )
        return page_tags.join(self.articles(), list(PAGE_KEYS), "left_semi").select(
            *page_tags.columns
        )

    @cached_property
    def article_points(self) -> DataFrame:
        return materialize(self.primary_tags("lat", "lon", "country"))

    def placed_in(self, layer: str, **index_options) -> DataFrame:
        """Spatially join each article to the features of ``layer`` that contain it."""
        points, index = run_concurrently(
            self.spark,
            lambda: self.article_points,
            lambda: ShapeIndex(self.layer(layer), **index_options),
        )
        return geotags.place_articles(points, index)

    @cached_property
    def article_country(self) -> DataFrame:
        return materialize(self.placed_in("countries"))

    @cached_property
    def article_hexagon(self) -> DataFrame:
        options = {"ids": ("layer", "gid"), "band_degrees": HEXAGON_BAND_DEGREES}
        return materialize(self.placed_in("hexbins", **options))

    def history(self, *columns: str) -> DataFrame:
        """Return deduplicated revisions with the revert detection columns and ``columns``."""
        return self.revisions("pos", "contributor", "ip", "sha1", *columns)

    def revert_events(self) -> DataFrame:
        return reverts.revert_events(self.history())

    def edit_counts(self) -> DataFrame:
        return reverts.count_editor_edits(self.revisions("contributor", "ip"))

    def mutual_reverts(self) -> DataFrame:
        return controversy.mutual_reverts(self.revert_events())

    @cached_property
    def stored_history(self) -> DataFrame:
        """Deduplicated ``history`` with ``ns``, materialized once for plans that reuse it."""
        return materialize(self.history("ns"))

    def pair_weights(self) -> DataFrame:
        return controversy.compute_weighted_pairs(self.stored_history)

    def contested_pages(self) -> DataFrame:
        """Compute controversy scores for pages with at least one mutual revert pair."""
        return controversy.contested_pages(self.stored_history)

    @cached_property
    def scores(self) -> DataFrame:
        return materialize(self.contested_pages())

    def page_controversy(self) -> DataFrame:
        pages = controversy.resolve_page_namespaces(
            self.stored_history, self.table("wiki_pages")
        )
        return controversy.with_scores(pages, self.contested_pages())


class StoredDataset(Dataset):
    """Read precomputed tables from a store, which contains no IP addresses, hashes or titles."""

    _INPUTS = {
        "revision_history": layout.REVISIONS,
        "geo_tags": layout.GEO_TAGS,
        "countries": layout.COUNTRIES,
        "provinces": layout.PROVINCES,
        "hexbins": layout.HEXBINS,
    }
    _PLACEMENTS = {
        "countries": layout.ARTICLE_COUNTRY,
        "provinces": layout.ARTICLE_PROVINCE,
    }

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._read = store.read

    def prepare(self, *properties: str) -> Dataset:
        return self

    def table(self, name: str) -> DataFrame:
        if name == "wiki_pages":
            return empty_table(self.spark, SCHEMAS[name])
        if name not in self._INPUTS:
            raise ValueError(
                f"this query needs the input table {name}, which a store lacks"
            )
        return self._read(self._INPUTS[name])

    def revisions(self, *columns: str) -> DataFrame:
        records = self.records()
        missing_columns = [name for name in columns if name not in records.columns]
        if missing_columns:
            raise ValueError(
                f"this query needs {', '.join(missing_columns)}, which a store lacks"
            )
        return records.select(*PAGE_KEYS, "revision", *columns)

    def located_revisions(self, *columns: str) -> DataFrame:
        base_columns = ["wiki", "ns", "page", "revision", "contributor", "iso2"]
        return self.records().select(*base_columns, *columns)

    def page_stats(self) -> DataFrame:
        return self._read(layout.PAGE_STATS)

    def first_edits(self) -> DataFrame:
        return self.page_stats().drop("num_revisions")

    def articles(self) -> DataFrame:
        return edits.articles(self.page_stats())

    def layer(self, name: str) -> DataFrame:
        return self.table(name)

    def primary_tags(self, *attributes: str) -> DataFrame:
        article_tags = self._read(layout.ARTICLE_GEOTAG_PRIMARY)
        return article_tags.select("wiki", "id", "page", "is_primary", *attributes)

    def placed_in(self, layer: str, **index_options) -> DataFrame:
        if layer in self._PLACEMENTS:
            return self._read(self._PLACEMENTS[layer])
        return super().placed_in(layer, **index_options)

    @cached_property
    def scores(self) -> DataFrame:
        return (
            self.page_controversy()
            .groupBy(*PAGE_KEYS)
            .agg(F.max("controversy_score").alias("controversy_score"))
        )

    def page_controversy(self) -> DataFrame:
        return self._read(layout.PAGE_CONTROVERSY)
