"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Only line hashes are sorted. The result is a run-length-encoded bitmap of each document's kept
lines, which is small enough to store alongside the corpus and apply at read time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from cartflow.llm.expressions import (
    WHITE_SPACE,
    digest,
    document_key,
    let,
    split_into_lines,
    unpack_with_text,
    text_or_empty,
)
from cartflow.operators.joins import lookup_join
from cartflow.scratch import ScratchSpace

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """Normalise a line for comparison by trimming ASCII whitespace and lowercasing A-Z."""
    trimmed = btrim(line, lit(WHITE_SPACE))
    is_ascii = length(line) == octet_length(line)
    ascii_lowercased = translate(trimmed, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return when(is_ascii, lower(trimmed)).otherwise(ascii_lowercased)


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Build bitmaps of lines to keep: ``document`` key, ``n_lines``, ``n_dropped``, ``kept_runs``.

    Lines whose key occurs in at least ``min_documents`` documents are dropped. ``keep_first``
    retains the first occurrence, ordered by ``doc_id`` (nulls first) and then position.
    ``kept_runs`` encodes the bitmap as the 0-based ``start`` and ``length`` of each kept run.

    Blank lines are always kept, and a null or empty text is one blank line. Rows with the same id
    and text count as one document and share a bitmap; rows with different texts are distinct even
    if their ids are equal or null. Texts and lines are never truncated. Other columns are ignored.
    Empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        hashes = transform(
            split_into_lines(text_or_empty()),
            lambda line: let(line_key(line), _hash_line_key),
        )
        hashed_docs = scratch.take(
            docs.select(document_key().alias("document"), hashes.alias("hashes"))
        )
        hashed_docs = scratch.save(hashed_docs.withColumn("n_lines", size("hashes")))
        lines = hashed_docs.select(
            "document", posexplode("hashes").alias("position", "hash")
        )
        lines = lines.where(col("hash").isNotNull())
        dropped_lines = lookup_join(
            lines, _find_common_hashes(lines, min_documents), ["hash"], "inner"
        )
        if keep_first:
            dropped_lines = dropped_lines.where(
                struct("document", "position") != col("first")
            )
        return scratch.keep(_aggregate_bitmaps(hashed_docs, dropped_lines))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, with its bitmap columns and ``kept_text``."""

    def select_kept_lines(lines: Column) -> Column:
        run_positions = transform(
            "kept_runs",
            lambda run: sequence(run["start"], run["start"] + run["length"] - 1),
        )
        return transform(flatten(run_positions), lambda position: get(lines, position))

    packed = docs.select(struct("*").alias("row"), document_key().alias("document"))
    text = coalesce(col("row.text"), lit(""))
    filtered_text = concat_ws("\n", let(split_into_lines(text), select_kept_lines))
    kept_text = when(col("n_dropped") > 0, filtered_text).otherwise(text)
    return packed.join(bitmaps, "document", "left").withColumn("kept_text", kept_text)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the lines excluded by :func:`build_keep_bitmaps`, preserving all rows and columns.

    Null text becomes an empty string. ``n_chars`` is recomputed if present.
    """
    with_kept_text = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first)
    )
    return unpack_with_text(with_kept_text, col("kept_text"))


def _hash_line_key(key: Column) -> Column:
    return when(key != "", digest(key))


def _find_common_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``hash`` in at least ``min_documents`` documents, with its ``first`` occurrence.

    Range partitioning on both hash and document spreads a frequent line over many tasks to avoid
    skew. Each task streams through its sorted partition, keeps each hash's first occurrence per
    document, and aggregates those to one row per hash.
    """
    partitioned = lines.repartitionByRange("hash", "document")
    sorted_lines = partitioned.sortWithinPartitions("hash", "document", "position")
    occurrence = row_number().over(
        Window.partitionBy("hash", "document").orderBy("position")
    )
    first_occurrences = sorted_lines.withColumn("occurrence", occurrence).where(
        col("occurrence") == 1
    )
    doc_freqs = first_occurrences.groupBy("hash").agg(
        count("*").alias("documents"),
        F.min(struct("document", "position")).alias("first"),
    )
    return doc_freqs.where(col("documents") >= min_documents).select("hash", "first")


def _aggregate_bitmaps(hashed_docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    combined = hashed_docs.select("document", "n_lines").unionByName(
        dropped_lines.select("document", "position"), allowMissingColumns=True
    )
    gaps_by_doc = combined.groupBy("document").agg(
        F.max("n_lines").alias("n_lines"),
        sort_array(collect_set("position")).alias("gaps"),
    )
    runs = zip_with(
        array_prepend("gaps", -1),
        array_append("gaps", col("n_lines")),
        lambda gap, next_gap: struct(
            (gap + 1).alias("start"), (next_gap - gap - 1).alias("length")
        ),
    )
    return gaps_by_doc.select(
        "document",
        col("n_lines").cast("long").alias("n_lines"),
        size("gaps").cast("long").alias("n_dropped"),
        F.filter(runs, lambda run: run["length"] > 0).alias("kept_runs"),
    )
