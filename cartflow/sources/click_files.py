"""Read raw CSV click files using each file's own header, with all values as strings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    pmod,
    reverse,
    size,
    transform,
)

from cartflow import folders
from cartflow.functions.csv_cells import cells
from cartflow.operators.events import with_column_computed_once
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import with_preceding_aggregate
from cartflow.schemas import CLICK_FIELDS
from cartflow.scratch import checkpointed, materialize_with_metric
from cartflow.sources.lines import with_line_numbers, get_first_lines, scan_splits

_LINES_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class RowCapCutoff:
    """The position of the last record within a row cap, and the number of records excluded."""

    file_name: str
    line_no: int
    left_out: int


def is_within_cutoff(cutoff: RowCapCutoff | None) -> Column:
    """Check whether a record is at or before the cutoff, ordered by file name and line number."""
    if cutoff is None:
        return lit(True)
    in_last_file = (col("file_name") == cutoff.file_name) & (
        col("line_no") <= cutoff.line_no
    )
    return (col("file_name") < cutoff.file_name) | in_last_file


def is_record() -> Column:
    """Check whether a line, joined with its header metadata, is a non-empty data row."""
    return (col("line_no") > col("header_no")) & (col("line_text") != "")


def is_unsent() -> Column:
    """Check whether a line, joined with its header metadata, is a record not yet ingested."""
    return is_record() & (col("line_no") > col("sent_through"))


@dataclass(frozen=True, eq=False)
class ClickFiles:
    """A set of click files, held as raw ``lines`` and one ``headers`` row per file."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | list[str], split_bytes: int | None = None
    ) -> Self:
        """Load click files from a file path, directory, list of paths or glob pattern.

        Only the start of each file is read for its header, so its records are scanned just once.
        """
        if isinstance(path, str) and not folders.glob_exists(spark, path):
            raise FileNotFoundError(f"there are no click files at {path}")
        splits = scan_splits(
            spark, [path] if isinstance(path, str) else path, split_bytes
        )
        return cls(splits, _parse_headers(get_first_lines(splits)))

    @classmethod
    def in_table(cls, lines: DataFrame) -> Self:
        """Build from a DataFrame of numbered lines, using each file's first line as its header."""
        min_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        return cls(
            lines,
            _parse_headers(
                lookup_join(lines, min_line_nos, min_line_nos.columns, "semi")
            ),
        )

    def only(self, predicate: Column) -> Self:
        """Filter files by a predicate on ``file_name``. Excluded files' records aren't scanned."""
        return replace(self, lines=self.lines.where(predicate))

    def after(self, progress: DataFrame) -> Self:
        """Return a copy that resumes each file in ``progress`` after its ``sent_through`` line."""
        headers = self.headers.drop("sent_through").join(progress, "file_name", "left")
        sent_through = coalesce("sent_through", "header_no")
        return replace(self, headers=headers.withColumn("sent_through", sent_through))

    def with_headers(self) -> DataFrame:
        """Join each line with its file's header line number, text, cells and column names."""
        return lookup_join(
            with_line_numbers(self.lines), self.headers, ["file_name"], "inner"
        )

    def records(self) -> DataFrame:
        """Return the click records not yet ingested, each with its file's header metadata."""
        return self.with_headers().where(is_unsent())

    def stops(
        self, caps: Sequence[int | None]
    ) -> dict[int | None, RowCapCutoff | None]:
        """Map each row cap to its cutoff, or to None if all records fit. 0 or None means no cap.

        Records are counted in blocks, and only the block containing a cutoff is sorted.
        """
        cutoffs = dict.fromkeys(caps)
        active_caps = [cap for cap in caps if cap]
        if not active_caps:
            return cutoffs
        if min(active_caps) < 0:
            raise ValueError("a row cap can't be negative")
        start = (col("line_no") - pmod("line_no", lit(_LINES_PER_BLOCK))).alias("start")
        blocks = (
            self.records().groupBy("file_name", start).agg(count("*").alias("records"))
        )
        blocks, total = materialize_with_metric(blocks, F.sum("records"), checkpointed)
        cutoff_blocks = (
            with_preceding_aggregate(
                blocks, "before", F.sum, "records", "start", col("file_name")
            )
            .withColumn("cap", explode(lit(active_caps)))
            .withColumn("wanted", col("cap") - coalesce("before", lit(0)))
            .where(col("wanted").between(1, col("records")) & (col("cap") < total))
        )
        for block in cutoff_blocks.collect():
            file_records = self.only(col("file_name") == block.file_name).records()
            line_nos = (
                file_records.where(start == block.start)
                .select("line_no")
                .orderBy("line_no")
            )
            (last_line_no,) = line_nos.limit(block.wanted).agg(F.max("line_no")).first()
            cutoffs[block.cap] = RowCapCutoff(
                block.file_name, last_line_no, total - block.cap
            )
        return cutoffs


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    """Parse headers into column ``names`` and ``positions``, keeping the last of any duplicates."""
    header = col("header_cells")
    names = array_distinct(header)
    positions = transform(
        names,
        lambda name: (size(header) - array_position(reverse(header), name)).cast("int"),
    )
    headers = first_lines.select(
        "file_name",
        col("line_no").alias("header_no"),
        col("line_no").alias("sent_through"),
        col("line_text").alias("header_text"),
        cells("line_text").alias("header_cells"),
    )
    return headers.withColumns({"names": names, "positions": positions})


def read_clicks(
    spark: SparkSession, path: str, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Read click files into a DataFrame of string columns. Fields missing from a file are null."""
    return with_fields(ClickFiles.at(spark, path).records()).select(
        *field_columns(fields)
    )


def with_fields(click_records: DataFrame) -> DataFrame:
    """Add ``fields``, a map from header names to cell text.

    Blank cells stay empty, missing cells are null and extra cells are dropped.
    """
    values = transform("positions", lambda position: get("cells", position))
    parsed = with_column_computed_once(click_records, "cells", cells("line_text"))
    return parsed.withColumn("fields", map_from_arrays("names", values)).drop("cells")


def field_columns(names: Sequence[str] = CLICK_FIELDS) -> list[Column]:
    """Extract the named entries of the ``fields`` map as columns."""
    return [col("fields")[name].alias(name) for name in names]
