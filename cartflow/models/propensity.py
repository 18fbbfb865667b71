"""Recovery propensity model for abandoned carts, based on cart features and user history."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log1p, unix_seconds

from cartflow.functions.fields import finite_or_null
from cartflow.functions.scoring import score_terms
from cartflow.operators.carts import is_abandoned
from cartflow.operators.groups import with_every_group
from cartflow.operators.joins import lookup_join
from cartflow.plans.recovery import USER_WINDOW_KEY, recoveries, shopping_windows
from cartflow.rules import DAY
from cartflow.schemas import CART_KEY
from cartflow.scratch import stored, new_workspace_path
from cartflow.sources import recorded

# The one-day gap prevents leakage: every training label is final before the test period starts.
TRAIN_BEFORE = datetime(2025, 3, 23, tzinfo=UTC)
TEST_PERIOD = (datetime(2025, 3, 24, tzinfo=UTC), datetime(2025, 3, 30, tzinfo=UTC))

_OUTPUT_COLUMNS = (*CART_KEY, "propensity_score", "recovered")


def _compute_user_history(windows: DataFrame) -> DataFrame:
    """Count a user's orders and abandonments as of the end of each window with an abandoned cart.

    The running sums read one row per user and window, so the time range bounds partition size.
    """
    timeline = windows.groupBy(*USER_WINDOW_KEY).agg(
        count_if(col("purchase_count") > 0).alias("orders"),
        count_if(is_abandoned()).alias("abandonments"),
    )
    cumulative = Window.partitionBy("user_id").orderBy(unix_seconds("window_start"))
    trailing_day = cumulative.rangeBetween(-DAY, 0)
    running_sums = [
        F.sum(metric).over(frame).alias(f"{metric}_{suffix}")
        for metric in ("orders", "abandonments")
        for suffix, frame in (("so_far", cumulative), ("last_day", trailing_day))
    ]
    history = timeline.select(*USER_WINDOW_KEY, "abandonments", *running_sums)
    return history.where(col("abandonments") > 0).drop("abandonments")


def _log_scale(amount: Column) -> Column:
    return log1p(greatest(amount.cast("double"), lit(0.0)))


def build_recovery_examples(events: DataFrame) -> DataFrame:
    """Return each abandoned cart with its label and numeric features as of its window end."""
    windows = shopping_windows(events)
    history = _compute_user_history(windows)
    count_cols = ["cart_count", "view_count", *history.drop(*USER_WINDOW_KEY).columns]
    flags = score_terms() | {"has_value": col("total_cart_value") > 0}
    del flags["base"]
    return lookup_join(
        recoveries(windows), history, USER_WINDOW_KEY, "inner", costly=True
    ).select(
        *_OUTPUT_COLUMNS,
        _log_scale(finite_or_null("total_cart_value")).alias("log_value"),
        *[_log_scale(col(name)).alias(f"log_{name}") for name in count_cols],
        *[
            condition.eqNullSafe(True).cast("double").alias(name)
            for name, condition in flags.items()
        ],
    )


def train_recovery_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression to the examples and save it to a new directory."""
    feature_cols = [name for name in examples.columns if name not in _OUTPUT_COLUMNS]
    labelled = examples.select(
        col("recovered").cast("int").alias("label"), *feature_cols
    )
    # Laplace smoothing: one all-zero example per class keeps the fit defined for any input.
    smoothed = with_every_group(labelled, "label", [0, 1]).fillna(0.0)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    # With so few features, Newton's method needs far fewer data passes than gradient descent.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-5, predictionCol="probability"
    )
    Pipeline(stages=[assembler, regression]).fit(smoothed).save(path)


def predict_recovery(examples: DataFrame, path: str) -> DataFrame:
    """Return the carts with the recovery ``probability`` predicted by the saved model."""
    return (
        PipelineModel.load(path)
        .transform(examples)
        .select(*_OUTPUT_COLUMNS, "probability")
    )


def learned_recovery_propensity(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    test_period: tuple[datetime, datetime] = TEST_PERIOD,
) -> DataFrame:
    """Train on a time-based split and return test predictions alongside the rule-based score.

    Returns one row per abandoned cart of a known user in the test period, with its ``recovered``
    label. These carts are held out from training.
    """
    examples = stored(build_recovery_examples(recorded.click_events(spark, data_dir)))
    model_path = new_workspace_path(spark, "recovery-model")
    start = col("window_start")
    train_recovery_model(examples.where(start < train_before), model_path)
    test_start, test_end = test_period
    return predict_recovery(
        examples.where((start >= test_start) & (start < test_end)), model_path
    )
