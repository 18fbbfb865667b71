"""User analytics: top users, profiles, retargeting audiences and identity resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from cartflow.functions.fields import empty_as_null, exact_price, is_type, all_non_empty
from cartflow.functions.measures import money_sum
from cartflow.functions.scoring import is_hot
from cartflow.operators.carts import (
    cart_features,
    detect_abandoned,
    is_abandoned,
    with_score,
    with_window_start,
)
from cartflow.operators.components import connected_components
from cartflow.operators.events import timed_events
from cartflow.operators.joins import lookup_join
from cartflow.rules import CART, PURCHASE
from cartflow.schemas import CART_KEY
from cartflow.scratch import checkpointed, stored, new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import replace_table


def _scored_features(events: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    return with_score(
        cart_features(events.where(all_non_empty("user_id")), extra=extra_aggs)
    )


def busiest_users(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top users by event count, with their cart abandonment metrics.

    A first pass over two columns finds the top users, so only their events are grouped into carts.
    """
    # Sort the rollup's grand total first so that the limit retains it along with the top users.
    event_counts = events.rollup("user_id").agg(
        count("*").alias("events"), grouping("user_id").alias("is_total")
    )
    sort_order = [desc("is_total"), desc("events"), "user_id"]
    valid_counts = event_counts.where((col("is_total") == 1) | all_non_empty("user_id"))
    rank_window = Window.orderBy(*sort_order)
    top_users = checkpointed(
        valid_counts.orderBy(*sort_order)
        .limit(top_n + 1)
        .select(
            "user_id",
            (row_number().over(rank_window) - 1).alias("user_rank"),
            "events",
            (col("events") / first("events").over(rank_window)).alias("event_share"),
        )
        .where(col("user_rank") > 0)
    )
    top_user_events = events.join(broadcast(top_users), "user_id", "semi")
    carts = _scored_features(top_user_events, [count("*").alias("rows")])
    is_window = col("window_start").isNotNull()
    subtotals = carts.groupingSets(
        [["user_id", "window_start"], ["user_id", "user_session"]], *CART_KEY
    ).agg(
        F.sum("rows").alias("rows"),
        count_if(is_abandoned()).alias("carts"),
        money_sum(where=is_abandoned()).alias("value"),
    )
    user_metrics = subtotals.groupBy("user_id").agg(
        count_if(all_non_empty("user_session")).alias("sessions"),
        F.max(when(is_window, col("rows"))).alias("peak_window_events"),
        F.sum(when(is_window, col("carts"))).alias("abandoned_carts"),
        money_sum("value", is_window).alias("revenue_at_risk"),
    )
    return broadcast(top_users).join(user_metrics, "user_id")


def user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's activity, exact spend, abandoned carts and latest abandoned cart score."""
    paid = F.sum(when(is_type(PURCHASE), exact_price())).alias("paid")
    carts = _scored_features(events, [F.max("event_ts").alias("last_event"), paid])
    latest_abandoned = F.max(
        when(is_abandoned(), struct("window_start", "propensity_score"))
    )
    return carts.groupBy("user_id").agg(
        F.sum("view_count").alias("views"),
        F.sum("cart_count").alias("carts"),
        F.sum("purchase_count").alias("purchases"),
        count_distinct(empty_as_null("user_session")).alias("sessions"),
        F.max("last_event").alias("last_seen_at"),
        money_sum("paid").alias("spent"),
        count_if(is_abandoned()).alias("abandoned_carts"),
        money_sum(where=is_abandoned()).alias("revenue_at_risk"),
        latest_abandoned["propensity_score"].alias("latest_score"),
    )


def reminder_list(events: DataFrame) -> DataFrame:
    """Return each user's latest abandoned cart and its products, if hot with no later purchase."""
    has_purchase = col("purchase_count") > 0
    # The minimum is the latest cart, with ties broken by highest score, then lowest session ID.
    sort_key = struct(
        (-unix_micros("window_start")).alias("age"),
        (-col("propensity_score")).alias("shortfall"),
        "user_session",
        "window_start",
        "total_cart_value",
        "propensity_score",
    )
    users = (
        _scored_features(events)
        .where(is_abandoned() | has_purchase)
        .groupBy("user_id")
        .agg(
            F.min(when(is_abandoned(), sort_key)).alias("cart"),
            F.max(when(has_purchase, col("window_start"))).alias("last_bought"),
        )
    )
    cart_cols = (
        "user_id",
        "window_start",
        "user_session",
        "total_cart_value",
        "propensity_score",
    )
    not_converted = col("last_bought").isNull() | (
        col("last_bought") <= col("window_start")
    )
    audience = users.select("user_id", "last_bought", "cart.*").where(
        is_hot() & not_converted
    )
    cart_events = with_window_start(
        events.where(is_type(CART) & all_non_empty("user_id"))
    )
    cart_items = cart_events.select(*CART_KEY, "product_id")
    product_ids = array_sort(collect_set(empty_as_null("product_id")))
    return (
        lookup_join(
            cart_items, audience.select(*cart_cols), CART_KEY, "inner", costly=True
        )
        .groupBy(*cart_cols)
        .agg(array_join(product_ids, ",").alias("product_ids"))
    )


def write_audience(events: DataFrame, output_dir: str) -> DataFrame:
    """Write the retargeting audience to ``<output_dir>/audience``, overwriting any previous run."""
    return replace_table(reminder_list(events), output_dir, "audience")


def identity_groups(clicks: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts that are transitively linked by shared sessions."""
    user_clicks = clicks.where(all_non_empty("user_id"))
    logins = stored(user_clicks.select("user_id", "user_session").distinct())
    valid_logins = logins.where(all_non_empty("user_session"))
    sessions = valid_logins.groupBy("user_session").agg(
        F.min("user_id").alias("first_user"), count("*").alias("users")
    )
    # Linking to the session's minimum user ID connects all its users with one edge per user.
    edges = lookup_join(
        valid_logins, sessions.where(col("users") > 1), ["user_session"], "inner"
    )
    roots = connected_components(edges.select("user_id", "first_user")).toDF(
        "user_id", "root"
    )
    carts = detect_abandoned(timed_events(user_clicks)).select(
        "user_id", lit(True).alias("is_cart")
    )
    group_id = coalesce(F.min("root"), "user_id").alias("group_id")
    users = stored(
        logins.select("user_id")
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(carts, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(group_id, count("is_cart").alias("carts"))
    )
    groups = users.groupBy("group_id").agg(
        count("*").alias("size"), F.sum("carts").alias("group_carts")
    )
    return lookup_join(users, groups.where(col("size") > 1), ["group_id"]).select(
        "user_id",
        "group_id",
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("group_carts", "carts").alias("group_abandoned_carts"),
    )


def heavy_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart abandonment for the 20 most active accounts, such as shared logins.

    Returns one row per account, with its share of all events, session count, peak events per
    window, and abandoned cart count and value.
    """
    return busiest_users(recorded.click_events(spark, data_dir))


def user_propensity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every user's activity, spending, abandoned carts and current score.

    Returns one row per known user. The current score is the highest in the user's latest window
    with an abandoned cart, or null if they never abandoned one.
    """
    return user_profiles(recorded.click_events(spark, data_dir))


def retargeting_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retargeting audience of users with a hot abandoned cart, including its products.

    Returns one row per user. Only the latest abandoned cart is considered, and users with a later
    purchase are excluded.
    """
    return write_audience(
        recorded.click_events(spark, data_dir), new_workspace_path(spark, "retargeting")
    )


def shopper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions to count abandoned carts per household.

    Returns one row per known user. The group ID is the group's minimum user ID, and a user with no
    shared sessions forms a group of one.
    """
    return identity_groups(recorded.click_log(spark, data_dir))
