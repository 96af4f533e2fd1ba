"""The command line: set up a store, load dumps into it, follow streams and run queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from editatlas.jobs import (
    cross_wiki,
    exports,
    inventory,
    ip_map,
    layers,
    load,
    lookups,
    validation,
)
from editatlas.literals import empty_table
from editatlas.operators.wikis import tagged_union
from editatlas.plans.catalog import discover_queries
from editatlas.plans.dataset import open_dataset
from editatlas.runtime import materialize
from editatlas.session import build_session
from editatlas.sources import boundaries
from editatlas.sources.dumps import DumpFolder, DumpSource, DumpTables, parse_date
from editatlas.sources.editions import read_edition_file
from editatlas.sources.ip_blocks import parse_networks, read_block_files
from editatlas.sources.tables import SCHEMAS, read_table
from editatlas.storage import files, layout
from editatlas.storage.store import Store
from editatlas.streaming import revisions as revision_streams
from editatlas.streaming.geotags import ArticlePlacementStream
from editatlas.streaming.pages import DumpIngestStream

STREAMS = {
    "dump_ingest": lambda spark, root, data: DumpIngestStream(spark, root, data.ip_map),
    "page_stats": lambda spark, root, data: revision_streams.PageStatsStream(
        spark, root
    ),
    "page_controversy": lambda spark, root, data: revision_streams.ControversyStream(
        spark, root
    ),
    "edit_bursts": lambda spark, root, data: revision_streams.EditBurstStream(
        spark, root
    ),
    "country_edits_monthly": lambda spark, root, data: revision_streams.MonthlyCountryEditsStream(
        spark, root, data.article_country, data.ip_map
    ),
    "article_placement": lambda spark, root, data: ArticlePlacementStream(
        spark, root, materialize(data.articles()), data.country_index
    ),
}

# A command's options are derived from its function signature; parameters without a default are
# required. The first line of its docstring is used as the help text.
OPTIONS = {
    "store": {"help": "folder of the store"},
    "dumps": {
        "help": "folder of dump files, or of the tables history_xml and geotag_sql"
    },
    "date": {"type": parse_date, "help": "dump date, like 20240120"},
    "wikis": {"nargs": "+", "help": "names of wikis, like dewiki"},
    "countries": {"help": "line-delimited GeoJSON, or a .parquet table"},
    "provinces": {"help": "line-delimited GeoJSON, or a .parquet table"},
    "hexbins": {
        "nargs": "+",
        "help": "LAYER=GEOJSON for each grid, or one .parquet table",
    },
    "ip_blocks": {"help": "CSV with the columns network and iso2, or a .parquet table"},
    "locations": {
        "help": "CSV with location_id and iso2; the blocks then have location_id"
    },
    "layer": {"help": "name of a boundary layer"},
    "features": {"help": "line-delimited GeoJSON"},
    "attributes": {"help": "the properties to keep, like 'name string, area double'"},
    "number_by": {"help": "the property by which features without ids are numbered"},
    "exported": {"help": "the store to which extract-revisions and score wrote"},
    "editions": {"help": "the tab-separated list of editions, or a .parquet table"},
    "commits": {"type": int, "help": "commit the editions in this many groups"},
    "statement": {"help": "Spark SQL over the store's tables"},
    "name": {"help": "a query shown by the command 'list'"},
    "job": {"choices": sorted(STREAMS)},
    "data": {"help": "folder of input tables, or a store"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "interval": {"help": "keep running, with a batch this often, like '1 minute'"},
    "out": {"help": "folder for what the job stores"},
    "save": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
}


def init(spark, store, countries, provinces, ip_blocks, hexbins=()):
    """Set up a store with the boundary layers and the IP map."""

    def read_layer(path: str, attributes: str = "") -> DataFrame:
        return _read_parquet_or_text(
            boundaries.read_feature_files, spark, path, attributes
        )

    if not hexbins:
        hexbins_df = empty_table(spark, SCHEMAS["hexbins"])
    elif hexbins[0].endswith(".parquet"):
        hexbins_df = spark.read.parquet(*hexbins)
    else:
        paths = dict(spec.split("=", 1) for spec in hexbins)
        hexbins_df = tagged_union(
            {name: read_layer(path) for name, path in paths.items()}, "layer"
        )
    lookups.init_boundary_layers(
        store,
        read_layer(countries, boundaries.COUNTRY_ATTRIBUTES),
        read_layer(provinces, boundaries.PROVINCE_ATTRIBUTES),
        hexbins_df,
    )
    lookups.load_ip_blocks(
        store, _read_parquet_or_text(read_block_files, spark, ip_blocks)
    )
    return lookups.describe_layers(store).groupBy("layer").count()


def add_layer(spark, store, layer, features, attributes, number_by=None):
    """Add any polygon layer, and place the stored articles in it."""
    _, placements_df = layers.add_layer(store, layer, features, attributes, number_by)
    return placements_df.groupBy("wiki").count()


def replace_layer(spark, store, layer, features):
    """Put in a new release of the countries or provinces, and refresh what depends on it."""
    schemas = {
        "countries": boundaries.COUNTRY_ATTRIBUTES,
        "provinces": boundaries.PROVINCE_ATTRIBUTES,
    }
    if layer not in schemas:
        raise SystemExit(
            f"{layer} is neither countries nor provinces; see the command 'add-layer'"
        )
    raw_df = _read_parquet_or_text(
        boundaries.read_feature_files, spark, features, schemas[layer]
    )
    layers.replace_layer(store, layer, boundaries.parse_layer(raw_df))


def build_ip_map(spark, store, ip_blocks, locations):
    """Replace the IP map by one from network blocks and a separate table of locations."""

    def read_csv(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.csv(path, header=True, mode="FAILFAST")

    input_dfs = [
        _read_parquet_or_text(read_csv, spark, path) for path in (ip_blocks, locations)
    ]
    return ip_map.build_ip_map(store, *input_dfs).groupBy("iso2").count()


def validate(spark, store, dumps, date=None, wikis=None):
    """Check dumps and quarantine what is wrong with them, without loading anything."""
    source = _read_dump_source(spark, dumps)
    history_df = source.history(wikis, date)
    geotags_df = source.geotags(wikis, date)
    return validation.report_dumps(
        store, validation.check_dumps(store, history_df, geotags_df)
    )


def extract_revisions(spark, store, dumps, ip_blocks, date=None, wikis=None):
    """Export the revisions of history dumps as CSV, with countries in place of addresses."""
    ranges = parse_networks(_read_parquet_or_text(read_block_files, spark, ip_blocks))
    history_df = _read_dump_source(spark, dumps).history(wikis, date)
    return (
        exports.extract_revisions(store, history_df, ranges)
        .groupBy("wiki", "dump_date")
        .count()
    )


def score(spark, store, dumps, date=None, wikis=None):
    """Score the pages of history dumps, export the scores as CSV and load them."""
    history_df = _read_dump_source(spark, dumps).history(wikis, date)
    return (
        exports.score_controversy(store, history_df)
        .groupBy("wiki", "dump_date")
        .count()
    )


def load_revisions(spark, store, dumps, date, wikis=None):
    """Load files named <wiki>-<date>-history-revisions.csv.gz."""
    lines_df = DumpFolder(spark, dumps).revision_exports(wikis, date)
    return exports.load_revision_csv(store, lines_df).groupBy("wiki").count()


def load_scores(spark, store, dumps, date, wikis=None):
    """Load files named <wiki>-<date>-controversy_scores.csv.gz."""
    lines_df = DumpFolder(spark, dumps).score_exports(wikis, date)
    return exports.load_score_csv(store, lines_df).groupBy("wiki").count()


def load_exports(spark, store, exported, date, wikis=None):
    """Load the revision and score exports of another store, as they were written."""
    exports.load_exports(store, Store(spark, exported), date, wikis)
    return store.read(layout.REVISIONS).groupBy("wiki").count()


def load_geotags(spark, store, dumps, date=None, wikis=None):
    """Load geotag dumps on their own, per wiki and date."""
    lines_df = _read_dump_source(spark, dumps).geotags(wikis, date)
    return exports.load_geo_tags(store, lines_df).groupBy("wiki", "dump_date").count()


def load_wiki(spark, store, dumps, date, wikis):
    """Load editions from their two dump files into their eight tables."""
    ref_data = lookups.Lookups.from_store(store)
    loaded = load.load_wikis(
        store, _read_dump_source(spark, dumps), date, ref_data, wikis
    )
    rejected = sorted(set(wikis) - set(loaded))
    if rejected:
        raise SystemExit(
            f"not loaded, see the table dump_reports: {', '.join(rejected)}"
        )
    return inventory.wiki_inventory(store)


def load_all(spark, store, dumps, date, editions, commits=1):
    """Load all listed editions and build the cross-wiki tables; run it again to resume."""
    wikis_df = _read_parquet_or_text(read_edition_file, spark, editions)
    ref_data = lookups.Lookups.from_store(store)
    load.load_all_wikis(
        store, _read_dump_source(spark, dumps), wikis_df, date, ref_data, commits
    )
    return store.read(layout.WIKI_STATS).orderBy("wiki")


def reload(spark, store, dumps):
    """Replace editions with their newer dumps, keeping those whose new dump is broken."""
    load.reload_wikis(
        store, _read_dump_source(spark, dumps), lookups.Lookups.from_store(store)
    )
    return inventory.wiki_inventory(store)


def build_cross_wiki(spark, store):
    """Rebuild the five tables that are derived across editions."""
    cross_wiki.build_cross_wiki_tables(store)
    return store.read(layout.WIKI_STATS).orderBy("wiki")


def unused(spark, store):
    """Name the folders of superseded and unfinished writes, which are safe to expire when idle."""
    print("\n".join(store.unused_folders()))


def sql(spark, store, statement, save=None):
    """Run Spark SQL over a store, whose tables and sizes are offered as views."""
    cross_wiki.register_views(store)
    return _write_or_return(spark.sql(statement), save)


def follow(spark, job, arrivals, out, data, interval=None):
    """Keep a table current from files as they arrive; run it again to go on."""
    stream = STREAMS[job](spark, out, open_dataset(spark, data))
    stream.follow(arrivals, interval=interval).awaitTermination()
    return stream.table.read()


def query(spark, name, data, out=None, save=None):
    """Run a named query."""
    func = discover_queries().get(name)
    if func is None:
        raise SystemExit(f"there is no query {name}; see the command 'list'")
    accepts_out_dir = "out_dir" in inspect.signature(func).parameters
    return _write_or_return(
        func(spark, data, out) if accepts_out_dir else func(spark, data), save
    )


COMMANDS = (
    init,
    add_layer,
    replace_layer,
    build_ip_map,
    validate,
    extract_revisions,
    score,
    load_revisions,
    load_scores,
    load_exports,
    load_geotags,
    load_wiki,
    load_all,
    reload,
    build_cross_wiki,
    unused,
    sql,
    follow,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per function in ``COMMANDS``, plus ``list``."""
    parser = argparse.ArgumentParser(prog="editatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name all queries.").set_defaults(command=None)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, func in discover_queries().items():
            print(f"{name}: {inspect.getdoc(func).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if "store" in options:
        options["store"] = Store(spark, options["store"])
    result_df = command(spark, **options)
    if result_df is not None:
        result_df.show(100, truncate=False)
    return 0


def _read_parquet_or_text(
    text_reader, spark: SparkSession, path: str, *args
) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return spark.read.parquet(path) if is_parquet else text_reader(spark, path, *args)


def _read_dump_source(spark: SparkSession, path: str) -> DumpSource:
    if "history_xml.parquet" not in files.list_names(spark, path):
        return DumpFolder(spark, path)
    return DumpTables(
        *[read_table(spark, path, name) for name in ("history_xml", "geotag_sql")]
    )


def _write_or_return(df: DataFrame, output_dir: str | None) -> DataFrame | None:
    if output_dir is None:
        return df
    df.write.parquet(output_dir)
    return None
