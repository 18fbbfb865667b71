"""Labelled training examples for fitting a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cartflow.llm.expressions import valid_utf8_text
from cartflow.operators.ordered import top_per_group


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` examples with ``text``, a 0/1 ``label`` and a random ``draw``.

    ``labels`` has columns ``doc_id`` and ``label``. Rows are sampled by a hash of the id, so the
    result is independent of partitioning. Null ids and labels are skipped. An id with multiple
    labels gets the majority label (1 on a tie), and an id with multiple texts yields one example.
    """
    valid_labels = (
        labels.select("doc_id", "label").dropna().withColumn("draw", xxhash64("doc_id"))
    )
    # Downsample first to keep the top-k step small regardless of the number of upstream tasks.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    downsampled = valid_labels.where(col("draw") / 2.0**64 + 0.5 <= fraction)
    majority_vote = (avg((col("label").cast("int") > 0).cast("int")) >= 0.5).cast("int")
    doc_labels = downsampled.groupBy("doc_id", "draw").agg(majority_vote.alias("label"))
    sampled_labels = broadcast(doc_labels.orderBy("draw").limit(max_rows))
    examples = docs.select("doc_id", valid_utf8_text()).join(sampled_labels, "doc_id")
    deduplicated = top_per_group(examples, ["doc_id"], [xxhash64("text")], 1, "copy")
    return deduplicated.select("text", "label", "draw")
