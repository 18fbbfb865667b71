"""Incremental maintenance of the persistent tables: the scored cart archive and the feature table."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from cartflow.functions.fields import empty_as_null
from cartflow.functions.measures import money_sum
from cartflow.functions.scoring import propensity_score, segment
from cartflow.operators.carts import cart_features, is_abandoned
from cartflow.operators.events import decode_timed_events
from cartflow.operators.joins import null_safe_join, lookup_join
from cartflow.rules import SCORING, ScoringRules
from cartflow.schemas import CART_KEY, FEATURES, SCORED_EXPORT
from cartflow.scratch import stored, new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.exports import parse_exports, read_exports, union_exports
from cartflow.sources.lines import split_lines
from cartflow.sources.outputs import read_table, replace_table
from cartflow.sources.partitioned import PartitionedTable
from cartflow.sources.replay import (
    deliver_daily,
    restore_export_files,
    safe_file_name,
    extract_safe_file_name,
)
from cartflow.sources.topic import FolderTopic

# Versions of a cart are compared by these columns, in order. The greatest is the current version.
_VERSION_ORDER_COLUMNS = (
    "processed_at",
    "view_count",
    "cart_count",
    "total_cart_value",
    "propensity_score",
)


def _version_key() -> Column:
    return struct(*_VERSION_ORDER_COLUMNS)


class CartArchive:
    """The latest version of each scored cart, in ``<base_dir>/carts``, partitioned by window day.

    Rows without a window have no partition and are quarantined in ``<base_dir>/quarantine``.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = PartitionedTable.by_window_day(
            spark, f"{base_dir}/carts", SCORED_EXPORT
        )
        self._quarantine = f"{base_dir}/quarantine"

    def load(self, scored: DataFrame) -> None:
        """Initialize the archive from historical rows. An existing archive's carts are unchanged."""
        self._reject_undated(scored)
        self.table.load(self._current_rows(scored))

    def merge(self, exported: DataFrame) -> DataFrame:
        """Upsert exported rows, and return those that were ``inserted`` or ``updated``.

        Only day partitions with changes are rewritten, so merging the same rows again is a no-op.
        """
        exported = stored(exported.select(*SCORED_EXPORT.names))
        self._reject_undated(exported)
        existing = self.table.touched_by(exported).select(
            *CART_KEY, _version_key().alias("known")
        )
        action = when(col("known").isNull(), "inserted").when(
            _version_key() > col("known"), "updated"
        )
        changes = stored(
            null_safe_join(self._current_rows(exported), existing, CART_KEY, "left")
            .select(*SCORED_EXPORT.names, action.alias("action"))
            .where(col("action").isNotNull())
        )
        self.table.apply_changes(f"merge-{uuid.uuid4().hex}", changes, CART_KEY)
        return changes

    def quarantined(self) -> DataFrame:
        """Return the distinct rejected rows."""
        return read_table(self.table.spark, self._quarantine, SCORED_EXPORT)

    def _reject_undated(self, scored: DataFrame) -> None:
        columns = SCORED_EXPORT.names
        undated = scored.where(col("window_start").isNull()).select(*columns).distinct()
        new_rejects = null_safe_join(undated, self.quarantined(), columns, "anti")
        new_rejects.write.mode("append").parquet(self._quarantine)

    @staticmethod
    def _current_rows(scored: DataFrame) -> DataFrame:
        # Exports don't distinguish empty IDs from missing ones, so normalize both to null.
        normalized_ids = {
            name: empty_as_null(name) for name in ("user_id", "user_session")
        }
        dated = scored.where(col("window_start").isNotNull()).withColumns(
            normalized_ids
        )
        latest = dated.groupBy(*CART_KEY).agg(F.max(_version_key()).alias("current"))
        return latest.select(*CART_KEY, "current.*")


class FeatureTable:
    """Features per window, user and session, partitioned by window day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable.by_window_day(spark, path, FEATURES)

    def load(self, events: DataFrame) -> None:
        """Initialize the table from click history. An existing table is left unchanged."""
        self.table.load(cart_features(events))

    def add(self, batch_id: str, events: DataFrame) -> None:
        """Merge a batch of events, regardless of lateness. Idempotent for a given ``batch_id``.

        Counts and sums are additive, so only the affected day partitions are read and earlier
        events aren't reprocessed.
        """
        new_features = stored(cart_features(events).select(*FEATURES.names))
        sums = [
            F.sum(name).alias(name) for name in FEATURES.names if name not in CART_KEY
        ]
        self.table.update(
            batch_id,
            new_features,
            lambda existing: existing.unionByName(new_features)
            .groupBy(*CART_KEY)
            .agg(*sums),
        )

    def read(self) -> DataFrame:
        """Return the features with each cart's current ``abandoned`` flag."""
        return self.table.read().withColumn("abandoned", is_abandoned())


def rescore(scored: DataFrame, output: str, rules: ScoringRules = SCORING) -> DataFrame:
    """Write every cart with a ``new_score`` to ``<output>/rescored`` and summarize segment transitions."""
    new_score = propensity_score(rules)
    rescored = replace_table(
        scored.withColumn("new_score", new_score), output, "rescored"
    )
    score_changed = ~col("new_score").eqNullSafe(col("propensity_score"))
    return rescored.groupBy(
        segment(otherwise="none").alias("old_segment"),
        "new_score",
        segment("new_score", otherwise="none").alias("new_segment"),
    ).agg(
        count("*").alias("carts"),
        count_if(score_changed).alias("changed_carts"),
        money_sum().alias("cart_value"),
    )


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_exports(split_lines(recorded.export_files(spark, data_dir)))


def read_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export directory into one typed DataFrame, tolerating corrupt files and mixed schemas.

    Returns one row per record in each valid file, including duplicates, with the source file name.
    """
    export_dir = new_workspace_path(spark, "exports")
    files = recorded.export_files(spark, data_dir)
    restore_export_files(files, export_dir)
    records = read_exports(spark, export_dir).select(
        extract_safe_file_name().alias("file"), *SCORED_EXPORT.names
    )
    file_names = files.select(safe_file_name().alias("file"), "file_name")
    joined = lookup_join(records, file_names, ["file"], "inner", costly=True)
    return joined.select("file_name", *SCORED_EXPORT.names)


def all_scored_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every scored cart from the archive and the named export files.

    No rows are deduplicated or filtered out. Archived rows have a null ``file_name``.
    """
    return union_exports(
        recorded.scored_archive(spark, data_dir), _read_exports(spark, data_dir)
    )


def merge_exports_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export files into the archive and report the merge action for each cart.

    Returns one row per window, user and session: the most recently processed version, marked as
    ``inserted``, ``updated`` or ``kept``.
    """
    archive = CartArchive(spark, new_workspace_path(spark, "archive"))
    archive.load(recorded.scored_archive(spark, data_dir))
    changes = archive.merge(_read_exports(spark, data_dir))
    merged = null_safe_join(
        archive.table.read(), changes.select(*CART_KEY, "action"), CART_KEY, "left"
    )
    return merged.fillna({"action": "kept"})


def upsert_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from click history, then incrementally merge each day's messages.

    The result matches a full recomputation over all events, including late arrivals. A late
    purchase therefore clears a cart's ``abandoned`` flag.
    """
    base_dir = new_workspace_path(spark, "features")
    features = FeatureTable(spark, f"{base_dir}/table")
    features.load(recorded.click_events(spark, data_dir))
    for day in deliver_daily(
        recorded.topic_messages(spark, data_dir), f"{base_dir}/topic"
    ):
        features.add(
            str(day),
            decode_timed_events(FolderTopic(f"{base_dir}/topic/{day}").read(spark)),
        )
    return features.read()


def rescore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archive with the current rules and summarize segment transitions.

    Returns one row per old segment and new score, with the cart count, total value and number of
    changed scores. Old scores outside all segments are reported under ``none``.
    """
    return rescore(
        recorded.scored_archive(spark, data_dir), new_workspace_path(spark, "rescoring")
    )
