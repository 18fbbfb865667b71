"""Random-walk models of click paths: product PageRank and purchase probability."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    struct,
    substr,
    substring,
    when,
)

from cartflow.functions.fields import is_type, all_non_empty
from cartflow.functions.measures import count_sum
from cartflow.operators.fixed_point import solve_fixed_point
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import pair_consecutive_events
from cartflow.rules import CART, PURCHASE, REMOVAL, VIEW
from cartflow.scratch import stored
from cartflow.sources import recorded

# Event types that make up a path, in tie-break order for equal timestamps.
_STEPS = (VIEW, CART, REMOVAL)


def browse_ranks(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for viewed products, with edges between consecutive views in a session."""
    views = events.where(is_type(VIEW) & all_non_empty("user_session", "product_id"))
    current_product = col("this.product_id")
    next_product = col("next.product_id")
    # Self-loops and final views get a null target, so their products stay in the graph.
    transitions = stored(
        pair_consecutive_events(views, "user_session", ["product_id"])
        .groupBy(
            current_product.alias("source"),
            when(next_product != current_product, next_product).alias("node"),
        )
        .agg(count("*").alias("moves"))
    )
    edges = transitions.where(col("node").isNotNull())
    products = (
        transitions.select(col("source").alias("node"))
        .unionByName(edges.select("node", "moves"), allowMissingColumns=True)
        .groupBy("node")
        .agg(count_sum("moves").alias("in_weight"))
    )
    out_weights = edges.groupBy("source").agg(F.sum("moves").alias("leaving"))
    weighted_edges = lookup_join(edges, out_weights, ["source"], "inner").select(
        "node", "source", (damping * col("moves") / col("leaving")).alias("weight")
    )
    # Teleportation is uniform, so rank is proportional to expected visits with one walk per product.
    teleport_terms = products.select("node", lit(1.0).alias("weight"))
    visits = solve_fixed_point(
        weighted_edges.unionByName(teleport_terms, allowMissingColumns=True)
    )
    normalized_rank = col("value") / visits.agg(F.sum("value")).scalar()
    return products.join(visits, "node").select(
        col("node").alias("product_id"),
        "in_weight",
        normalized_rank.alias("browse_rank"),
    )


def _encode_state(step: Column) -> Column:
    """Encode a step's state as a one-digit event type code followed by the product ID."""
    return concat(step["kind"].cast("string"), step["product_id"])


def _steps_until_purchase(events: DataFrame) -> DataFrame:
    """Return each session's steps up to its first purchase.

    ``kind`` is the event type code, and ``buys`` flags sessions that converted.
    """
    valid_events = events.where(all_non_empty("user_session", "product_id"))
    purchases = valid_events.where(is_type(PURCHASE))
    first_purchases = purchases.groupBy("user_session").agg(
        F.min("event_ts").alias("bought_at")
    )
    type_code = array_position(lit(list(_STEPS)), col("event_type")).alias("kind")
    steps = valid_events.where(is_type(*_STEPS)).select(
        "user_session", "event_ts", type_code, "product_id"
    )
    return (
        lookup_join(steps, first_purchases, ["user_session"])
        .where(col("event_ts") <= coalesce("bought_at", "event_ts"))
        .withColumn("buys", col("bought_at").isNotNull())
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a walk from each product and event type ends in a purchase.

    Sessions are truncated at their first purchase. The results are the absorption probabilities of
    the Markov chain built from the observed transitions.
    """
    paths = _steps_until_purchase(events)
    transitions = stored(
        pair_consecutive_events(paths, "user_session", ["kind", "product_id", "buys"])
        .groupBy(
            _encode_state(col("this")).alias("node"),
            _encode_state(col("next")).alias("source"),
        )
        .agg(
            count("*").alias("made"),
            count_if(col("next").isNotNull() | col("this.buys")).alias("not_failed"),
        )
    )
    # Self-loops only delay absorption, so only transitions that leave a state affect the result.
    leaves_state = ~col("node").eqNullSafe(col("source"))
    states = transitions.groupBy("node").agg(
        F.sum("made").alias("moves"), count_sum("made", leaves_state).alias("leaving")
    )
    terms = lookup_join(
        transitions.where(leaves_state & (col("not_failed") > 0)),
        states,
        ["node"],
        "inner",
    )
    # Long chains only come from long sessions, so position states by session and event time.
    state_positions = paths.groupBy(
        _encode_state(struct("kind", "product_id")).alias("node")
    ).agg(F.min(struct("user_session", "event_ts")).alias("place"))
    weighted_terms = terms.withColumn("weight", col("not_failed") / col("leaving"))
    probabilities = solve_fixed_point(weighted_terms, state_positions)
    event_type = element_at(lit(list(_STEPS)), substring("node", 1, 1).cast("int"))
    return states.join(probabilities, "node", "left").select(
        substr("node", lit(2)).alias("product_id"),
        event_type.alias("event_type"),
        "moves",
        least(greatest("value", lit(0.0)), lit(1.0)).alias("purchase_probability"),
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank on the browsing graph, to choose which to feature in reminders.

    Returns one row per viewed product, with its inbound transition count. Ranks sum to 1.
    """
    return browse_ranks(recorded.click_events(spark, data_dir))


def purchase_path_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase probability after each product is viewed, added to a cart or removed.

    Returns one row per product and event type seen in a path, with its outbound transition count.
    """
    return compute_purchase_probabilities(recorded.click_events(spark, data_dir))
