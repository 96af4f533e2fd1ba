"""Streaming jobs that process revision records. Late-arriving rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_ANONYMOUS, IS_ARTICLE, month_of
from editatlas.jobs.merges import add_stored_counts
from editatlas.literals import empty_table
from editatlas.operators import PAGE_KEYS
from editatlas.operators.bursts import HOURLY_COLUMNS, edit_bursts, hourly_activity
from editatlas.operators.controversy import contested_pages, with_scores
from editatlas.operators.edits import count_page_revisions
from editatlas.operators.geoip import IpCountryMap
from editatlas.operators.sequences import DEFAULT_SEGMENT_ROWS
from editatlas.runtime import materialize, materialize_with_metrics
from editatlas.storage.changes import BucketedTable, KeyedTable
from editatlas.streaming.base import TableStream

# Filter and materialize a batch's pages only if most rows in their buckets belong to other pages.
# Otherwise the copy costs more than reprocessing those other pages, so read the buckets directly.
_IS_MOSTLY_UNTOUCHED = "sum(if(is_touched, -num_revisions, num_revisions)) > 0"


def _deduplicate_revisions(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the first occurrence of each revision. State is keyed by revision to avoid page skew."""
    dedup_keys = [*PAGE_KEYS, "revision"]
    return df.select(*dedup_keys, *columns).dropDuplicates(dedup_keys)


def _with_hashed_ips(df: DataFrame) -> DataFrame:
    """Replace each ``ip`` with a 128-bit digest to keep raw IP addresses out of the state.

    Digests do not compress, so registered accounts keep their IDs. An empty or numeric ``ip`` is
    also left unhashed: it is not an address, and must still match a hidden editor or the account
    with that ID, respectively.
    """
    digest = "base64(unhex(left(sha2(ip, 256), 32)))"
    masked_ip = rf"if(ip RLIKE r'^-?[0-9]{{0,19}}\z', ip, {digest})"
    return df.withColumn("ip", F.expr(f"if({IS_ANONYMOUS}, {masked_ip}, NULL)"))


def _open_state(job: TableStream, name: str, schema_ddl: str) -> BucketedTable:
    """Open a job's per-page state table and check that it covers every batch in the output."""
    state = BucketedTable(job.spark, f"{job.root}/state/{name}", schema_ddl, PAGE_KEYS)
    if not state.labels() >= job.table.labels():
        raise ValueError(
            f"the state in {job.root} is missing or outdated; start in a new folder"
        )
    return state


def _read_touched_state(
    batch_df: DataFrame, state: BucketedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's distinct page keys and all ``state`` rows in the matching buckets."""
    batch_keys = materialize(
        batch_df.select(*PAGE_KEYS).distinct(), read_in=state.spark
    )
    return batch_keys, (
        state.buckets_of(batch_keys) if state.num_batches() else state.read()
    )


def _count_page_rows(state_df: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Count rows per page in ``state_df``, flagging pages in ``batch_keys`` as ``is_touched``."""
    flags = batch_keys.withColumn("is_touched", F.lit(True))
    return count_page_revisions(state_df).join(
        flags.hint("shuffle_hash"), list(PAGE_KEYS), "left"
    )


def _update_page_lengths(page_counts: DataFrame, new_df: DataFrame) -> DataFrame:
    """Add the revisions in ``new_df`` to the per-page revision counts."""
    increments = new_df.select(*PAGE_KEYS, F.lit(1).alias("num_revisions"))
    combined_df = page_counts.select(*increments.columns).unionByName(increments)
    return combined_df.groupBy(*PAGE_KEYS).agg(
        F.expr("sum(num_revisions) AS num_revisions")
    )


def _filter_touched_pages(df: DataFrame, batch_keys: DataFrame) -> DataFrame:
    return df.join(batch_keys.hint("shuffle_hash"), list(PAGE_KEYS), "left_semi")


class PageStatsStream(TableStream):
    """Maintains each page's first and last edit times and revision count, per namespace."""

    input_table = "revision_history"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        schema_ddl = """wiki string, ns int, page bigint, created_at timestamp_ntz,
            last_edited_at timestamp_ntz, num_revisions bigint"""
        table = KeyedTable(
            spark, f"{root}/page_stats", schema_ddl, ["wiki", "ns", "page"]
        )
        super().__init__(spark, root, table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            _deduplicate_revisions(stream_df, "ns", "ts")
            .groupBy(*self.table.keys)
            .agg(
                F.expr("min(ts) AS created_at"),
                F.expr("max(ts) AS last_edited_at"),
                F.expr("count(*) AS num_revisions"),
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


class MonthlyCountryEditsStream(TableStream):
    """Maintains monthly counts of anonymous article edits by article country and editor country."""

    input_table = "revision_history"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        article_country: DataFrame,
        ip_map: IpCountryMap,
    ):
        schema_ddl = """month date, wiki string, country_gid bigint, editor_iso2 string,
            num_revisions bigint"""
        keys = ["month", "wiki", "country_gid", "editor_iso2"]
        super().__init__(
            spark, root, KeyedTable(spark, f"{root}/country_edits", schema_ddl, keys)
        )
        self._article_country = article_country
        self._ip_map = ip_map

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        anon_edits = stream_df.filter(f"{IS_ARTICLE} AND {IS_ANONYMOUS}")
        return _deduplicate_revisions(
            anon_edits.withColumn("month", month_of()), "month", "ip"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        counts = (
            self._ip_map.locate(batch_df)
            .groupBy(*PAGE_KEYS, "month", "iso2")
            .count()
            .join(self._article_country, list(PAGE_KEYS))
            .groupBy(
                "month",
                "wiki",
                F.expr("gid AS country_gid"),
                F.expr("iso2 AS editor_iso2"),
            )
            .agg(F.expr("sum(count) AS num_revisions"))
        )
        self.table.upsert(add_stored_counts(self.table, counts), label)


class ControversyStream(TableStream):
    """Maintains each page's controversy score.

    A late revision changes the reverts around it, so revision histories are stored in a table and
    the pages in each batch are rescored with the same plan as the batch job. That table is also
    used for deduplication, so the streaming query itself is stateless.

    Each batch counts the stored revisions once. The counts determine whether buckets are read
    directly, identify pages too large for a single task, and are included in the output.
    """

    input_table = "revision_history"
    stores_batches = False

    def __init__(self, spark: SparkSession, root: str):
        schema_ddl = (
            "wiki string, page bigint, num_revisions bigint, controversy_score bigint"
        )
        super().__init__(
            spark,
            root,
            KeyedTable(spark, f"{root}/page_controversy", schema_ddl, PAGE_KEYS),
        )
        self._history = _open_state(
            self,
            "revisions",
            """wiki string, page bigint, revision bigint, pos bigint, contributor bigint,
            ip string, sha1 string""",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *PAGE_KEYS, "revision", "pos", "contributor", "ip", "sha1"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_keys, history_df = _read_touched_state(batch_df, self._history)
        counts = count_page_revisions(history_df)
        is_mostly_untouched = False
        if self._history.num_batches():
            flagged_counts = _count_page_rows(history_df, batch_keys)
            counts, metrics = materialize_with_metrics(
                flagged_counts, mostly_others=_IS_MOSTLY_UNTOUCHED
            )
            is_mostly_untouched = metrics["mostly_others"]
        if is_mostly_untouched:
            history_df = materialize(self._history.lookup(batch_keys))
            counts = counts.filter("is_touched")
        incoming_df = _with_hashed_ips(batch_df)
        salt = F.expr(f"pos DIV {DEFAULT_SEGMENT_ROWS}")
        new_df = self._history.append_unseen(
            incoming_df, label, history_df, "revision", salt
        )
        counts = materialize(_update_page_lengths(counts, new_df))
        prune_fn = None if is_mostly_untouched else self._history.buckets_of
        contested = contested_pages(
            history_df.unionByName(new_df), lengths=counts, narrow=prune_fn
        )
        self.table.upsert(
            with_scores(_filter_touched_pages(counts, batch_keys), contested), label
        )


class EditBurstStream(TableStream):
    """Maintains each article's edit bursts, replacing them when new revisions extend or merge them.

    Each batch is written directly to the hourly activity table, which all later steps read from.
    """

    input_table = "revision_history"
    stores_batches = False

    def __init__(self, spark: SparkSession, root: str):
        schema_ddl = """wiki string, page bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
            num_revisions bigint, num_editors bigint"""
        super().__init__(
            spark, root, KeyedTable(spark, f"{root}/edit_bursts", schema_ddl, PAGE_KEYS)
        )
        self._activity = _open_state(self, "activity", HOURLY_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        article_edits = _with_hashed_ips(stream_df.filter(IS_ARTICLE))
        return _deduplicate_revisions(article_edits, "ts", "contributor", "ip")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # If a failed attempt already stored the activity, listing the page keys consumes the batch.
        incoming_df = (
            batch_df
            if label in self._activity.labels()
            else self._store_activity(batch_df, label)
        )
        batch_keys, activity = _read_touched_state(incoming_df, self._activity)
        is_first_batch = self._activity.num_batches() == 1
        if (
            not is_first_batch
            and _count_page_rows(activity, batch_keys)
            .selectExpr(_IS_MOSTLY_UNTOUCHED)
            .first()[0]
        ):
            activity = materialize(self._activity.lookup(batch_keys))
        self.table.replace(
            batch_keys, _filter_touched_pages(edit_bursts(activity), batch_keys), label
        )

    def _store_activity(self, batch_df: DataFrame, label: str) -> DataFrame:
        # A union runs in the session of its left DataFrame. The streaming session disables adaptive
        # query execution, without which a single task would write a hot page's entire bucket.
        activity = empty_table(self.spark, HOURLY_COLUMNS).unionByName(
            hourly_activity(batch_df)
        )
        self._activity.append(activity, label)
        return self._activity.added_by(label)
