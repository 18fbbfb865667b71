"""Document fingerprints by consistent weighted sampling, with built-in functions only.

The method is that of Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching"
(2010). A text is its words, each weighed by how often it occurs. For every sample, each word draws
two Gamma(2, 1) numbers and a uniform one from its own hash and makes a bid of them; the lowest bid
wins. Two texts have the same winner with a chance that equals their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode_outer,
    right,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
)

from cartflow.llm.expressions import indices, let, text_or_empty, split_into_words

# Each sample is written as this many hexadecimal digits.
_DIGITS_PER_SAMPLE = 4

# A winning bid times the text's total weight is exponentially distributed. It exceeds this value
# twice in a billion samples, so a word that can't bid lower is spared its logarithms.
_HASH_PRUNING_THRESHOLD = 20.0

# Samples are drawn in bands of this many, which keeps the generated code small.
_SAMPLES_PER_BAND = 16


def compute_fingerprints(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), bands: int = 4
) -> DataFrame:
    """For each row, the columns in ``keep`` and the ``fingerprint`` of its ``text``.

    A fingerprint has sixteen samples for each of the ``bands``, and covers a text of any length.
    Equal texts have equal fingerprints, and so have all texts without a word, null included.
    Repeated rows and rows with null columns get a result each. Other columns are ignored, as is a
    kept one that is itself named ``fingerprint``. No rows give no rows.

    The bids are reduced in the task that reads the text, so only a few short rows per text move.
    """
    kept = [name for name in keep if name != "fingerprint"]
    carried = [f"kept_{at}" for at in range(len(kept))]
    texts = docs.select(*kept, text_or_empty()).toDF(*carried, "text")
    terms = texts.select(
        *carried,
        xxhash64("text").alias("text_hash"),
        _extract_weighted_terms(col("text")).alias("terms"),
    )
    ceiling = try_divide(
        lit(_HASH_PRUNING_THRESHOLD), try_element_at("terms", lit(-1))["so_far"]
    )
    key = [*carried, "text_hash"]
    bidders = (
        terms.withColumn("band", explode(indices(lit(bands))))
        .withColumn("ceiling", ceiling)
        .select(
            *key, "band", "ceiling", posexplode_outer("terms").alias("at", "bidder")
        )
        .withColumn("term", xxhash64("bidder.term", "band"))
        .withColumn("weight", coalesce("bidder.weight", lit(1.0)))
    )
    by_band = bidders.groupBy(*key, "band").agg(
        array(
            *[
                F.min(_weighted_sample_hash(sample))
                for sample in range(_SAMPLES_PER_BAND)
            ]
        ).alias("winners"),
        count_if(coalesce("at", lit(0)) == 0).cast("int").alias("rows"),
    )
    in_order = sort_array(collect_list(struct("band", "winners")))
    sampled = by_band.groupBy(*key).agg(
        flatten(in_order["winners"]).alias("winners"), F.max("rows").alias("rows")
    )
    fingerprint = concat_ws("", transform("winners", _encode_min_hash))
    once_per_row = explode(array_repeat(fingerprint, col("rows")))
    return sampled.select(*carried, once_per_row).toDF(*kept, "fingerprint")


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree; it estimates the texts' similarity."""

    def agree(sample: Column) -> Column:
        start = sample * _DIGITS_PER_SAMPLE + 1
        digits = lit(_DIGITS_PER_SAMPLE)
        return one.substr(start, digits) == other.substr(start, digits)

    samples = (length(one) / _DIGITS_PER_SAMPLE).cast("int")
    return size(F.filter(indices(samples), agree)) / samples


def _extract_weighted_terms(text: Column) -> Column:
    """Each different word's hash as ``term``, its ``weight``, and the weights' sum ``so_far``."""

    def counted(hashes: Column) -> Column:
        def run(ends: Column, end: Column, at: Column) -> Column:
            weight = end - coalesce(get(ends, at - 1), lit(-1))
            term = get(hashes, end)
            return struct(
                term.alias("term"), weight.alias("weight"), (end + 1).alias("so_far")
            )

        def ends_run(at: Column) -> Column:
            return ~get(hashes, at).eqNullSafe(get(hashes, at + 1))

        return let(
            F.filter(indices(size(hashes)), ends_run),
            lambda ends: transform(ends, lambda end, at: run(ends, end, at)),
        )

    return let(
        sort_array(transform(split_into_words(text), lambda word: xxhash64(word))),
        counted,
    )


def _weighted_sample_hash(sample: int) -> Column:
    """A term's bid for one sample, or null if it is sure to lie above ``ceiling``.

    The logarithms of weights are cut into steps of a gamma length, the sum of two exponential draws
    that reach ``below`` and ``above`` weight 1. The bid is a second gamma draw over the top of the
    step that the weight lies in. Most weights lie in the first step, whose top is ``1 / above``.
    """

    def uniform(stream: int, skipped: int, bits: int) -> str:
        drawn = f"shiftright(xxhash64(term ^ {2 * sample + stream}L), {skipped}) & {2**bits - 1}L"
        return f"((({drawn}) + 0.5D) * {2.0**-bits}D)"

    below = uniform(1, 0, 32)
    above = uniform(0, 0, 32)
    product = f"({uniform(0, 32, 16)} * {uniform(0, 48, 16)})"
    in_first_step = f"weight * {above} < 1"
    step = f"({below} * {above})"
    steps_up = f"floor(ln({below} / weight) / ln({step}))"
    over_top = f"if({in_first_step}, 1D, pow({step}, {steps_up})) * {above}"
    at_least = f"(1 - {product}) * if({in_first_step}, {above}, {step} / weight)"
    return expr(f"if({at_least} < ceiling, -ln({product}) * ({over_top}), NULL)")


def _encode_min_hash(winning_bid: Column) -> Column:
    """A few digits for a winner. Its bid depends on just its term and step, and so names both."""
    return lower(
        right(lpad(F.hex(xxhash64(winning_bid)), 16, "0"), lit(_DIGITS_PER_SAMPLE))
    )
