"""Column expressions on whole texts, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    length,
    lit,
    make_valid_utf8,
    nullifzero,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """The column ``text``, in which null counts as empty."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """:func:`whole_text` with U+FFFD for bytes that aren't UTF-8, which Arrow would refuse."""
    return make_valid_utf8(text_or_empty()).alias("text")


def split_into_words(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    """The number of words."""
    return size(split_into_words(text)).cast("long")


def split_into_lines(text: Column) -> Column:
    """The parts between line feeds. An empty text is one empty line."""
    return split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, not again for each element of some array."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The numbers from 0 to below ``count``; none if that isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def digest(content: Column) -> Column:
    """Sixteen bytes that stand for a text, so that texts can be matched without being moved."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key() -> Column:
    """A join key that tells documents apart even where ids are null or used twice."""
    # Saved keys come back nullable. If this one weren't, a join would cast it and shuffle anew.
    return struct(
        col("doc_id"), nullifzero(xxhash64(text_or_empty())).alias("text_hash")
    )


def hash_range_bucket(hashed: Column, slices: int) -> Column:
    """Which of some equal ranges a 64-bit hash falls in. It never falls as the hash rises."""
    return floor(hashed / 2.0**64 * slices)


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """The fields of the struct column ``row``, with a new ``text`` and, if there, ``n_chars``.

    Operators carry their input's rows in such a struct, where no name can clash with their own.
    """
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in packed.schema["row"].dataType.names:
        row = row.withField("n_chars", length("new_text").cast("long"))
    return (
        packed.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
