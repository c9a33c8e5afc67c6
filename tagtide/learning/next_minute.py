"""Next-minute forecasts for the global leaderboard.

Both models use a tag's recent "levels" as features: its mean share of all tag uses over the last 1 to 32 minutes, times
the baseline traffic. Unlike raw counts, levels do not drop during an outage or spike with the backlog that follows.
Training uses every minute before the cutoff. Minutes around a traffic spike are downweighted, since a single spike
would otherwise dominate the fit.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from tagtide.functions.clock import MINUTE, shifted
from tagtide.learning.holdout import Holdout
from tagtide.operators.joins import null_safe_join
from tagtide.operators.messages import arrival_minute, count_tag_uses
from tagtide.operators.ranking import rank_tags
from tagtide.operators.timeline import add_rolling_sums
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

LEVEL_MINUTES = (1, 2, 4, 8, 16, 32)
# Lookback windows for the baseline traffic and the board's typical cutoff count. Both must be in LEVEL_MINUTES.
_BASELINE_MINUTES = 16
_CUTOFF_MINUTES = 8
# A minute's sample weight is halved when the surrounding traffic reaches this multiple of the median.
HALF_WEIGHT_TRAFFIC = 3

_LEVEL_COLUMNS = [f"level_{span}" for span in LEVEL_MINUTES]


def board_entry_prediction(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Predict the ``probability`` that each tag used in a minute of the last hour is on the next minute's board.

    Fits a logistic regression on the tag's levels relative to the board's recent cutoff count. Falls back to
    ``on_board`` if no minute before the training cutoff has a known outcome.
    """
    messages = read_messages(spark, data_dir)
    log_ratios = [
        log((col(level) + 0.5) / (col("bar") + 0.5)) for level in _LEVEL_COLUMNS
    ]
    examples = build_tag_minute_features(messages, settings).withColumn(
        "label", col("on_next").cast("double")
    )
    train_df, test_df = _split_train_test(
        examples, [col("on_board"), *log_ratios], Holdout.of(messages)
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", col("on_board").cast("double"))
    else:
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="trust",
            predictionCol="probability",
            regParam=1e-3,
            tol=0.01,
        )
        predictions = regression.fit(train_df).transform(test_df)
    return predictions.select(
        "minute_start", "tag", "n", "on_board", "on_next", "probability"
    )


def tag_count_forecast(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Forecast the next-minute count ``next_n`` of each tag on a minute's board in the last hour.

    Fits a linear regression on the tag's count and levels. Large counts have higher variance, so they are downweighted.
    ``forecast`` falls back to ``n`` if no minute before the training cutoff has a known outcome.
    """
    messages = read_messages(spark, data_dir)
    examples = build_tag_minute_features(messages, settings).filter("on_board")
    train_df, test_df = _split_train_test(
        examples, [col(name) for name in ("n", *_LEVEL_COLUMNS)], Holdout.of(messages)
    )
    train_df = train_df.withColumn("weight", col("trust") / (col("level_2") + 1))
    mean, mean_square = train_df.selectExpr(
        [f"sum(weight * pow(next_n, {p})) / sum(weight)" for p in (1, 2)]
    ).first()
    if mean is None:
        predictions = test_df.withColumn("prediction", col("n"))
    else:
        label_stddev = max(mean_square - mean**2, 0) ** 0.5
        # The levels are nearly collinear and need a ridge penalty, which Spark expects in the label's units.
        regression = LinearRegression(
            labelCol="next_n",
            weightCol="weight",
            regParam=0.01 * label_stddev,
            solver="normal",
        )
        predictions = regression.fit(train_df).transform(test_df)
    forecast = greatest("prediction", lit(0.0)).alias("forecast")
    return predictions.select("minute_start", "tag", "n", "next_n", forecast)


def build_tag_minute_features(
    messages: DataFrame, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build one row of features and labels for each tag used in each minute.

    ``n``, ``on_board``, ``bar`` (the board's recent cutoff count) and the levels are known at the end of the minute;
    ``next_n`` and ``on_next`` are labels from the following minute. ``peak_traffic`` is the maximum of the current
    minute's total tag uses, the next minute's and the baseline.
    """
    counts = store(count_tag_uses(messages, arrival_minute(), prefix=settings.prefix))
    boards = rank_tags(counts, ["minute_start"], settings.k).drop("n")
    ranked_counts = counts.join(boards, ["minute_start", "tag"], "left")
    shares = null_safe_join(
        ranked_counts, _aggregate_traffic(ranked_counts, settings.k), ["minute_start"]
    ).selectExpr("*", "n / all_n AS share")

    lookback_specs = {
        f"shares_{span}": ("share", 1 - span, 0) for span in LEVEL_MINUTES
    }
    lookahead_specs = {"next_n": ("n", 1, 1), "next_rank": ("rank", 1, 1)}
    return add_rolling_sums(
        shares, ["tag"], "minute_start", MINUTE, lookback_specs | lookahead_specs
    ).selectExpr(
        "minute_start",
        "tag",
        "n",
        "rank IS NOT NULL AS on_board",
        f"usual * bar_shares / minutes_{_CUTOFF_MINUTES} AS bar",
        *[
            f"usual * shares_{span} / minutes_{span} AS level_{span}"
            for span in LEVEL_MINUTES
        ],
        "next_n",
        "next_rank > 0 AS on_next",
        "all_n",
        "greatest(all_n, next_all_n, usual) AS peak_traffic",
    )


def _aggregate_traffic(ranked_counts: DataFrame, k: int) -> DataFrame:
    """Compute per-minute tag totals, their baseline (``usual``) and rolling sums of active minutes and rank-k share."""
    cutoff_count = F.max(when(col("rank") == k, col("n")).otherwise(1))
    minute_totals = ranked_counts.groupBy("minute_start").agg(
        F.sum("n").alias("all_n"), cutoff_count.alias("last_count")
    )
    rolling_specs = {
        f"minutes_{span}": (lit(1), 1 - span, 0) for span in LEVEL_MINUTES
    } | {
        "logs": (log("all_n"), 1 - _BASELINE_MINUTES, 0),
        "bar_shares": (col("last_count") / col("all_n"), 1 - _CUTOFF_MINUTES, 0),
        "next_all_n": ("all_n", 1, 1),
    }
    # Use the geometric mean, which is robust to a single traffic spike.
    baseline = exp(col("logs") / col(f"minutes_{_BASELINE_MINUTES}"))
    return add_rolling_sums(
        minute_totals, [], "minute_start", MINUTE, rolling_specs
    ).withColumn("usual", baseline)


def _split_train_test(
    examples: DataFrame, features: list[Column], holdout: Holdout
) -> tuple[DataFrame, DataFrame]:
    """Return training rows (label known by the cutoff, weight in ``trust``) and later test rows with a next minute."""
    feature_vector = array_to_vector(
        array([feature.cast("double") for feature in features])
    )
    examples = store(examples).withColumn("features", feature_vector)
    minute = col("minute_start")
    train_df = examples.filter(shifted(minute, 2 * MINUTE) <= holdout.cut)
    median_traffic = (
        train_df.select(minute, "all_n")
        .distinct()
        .agg(percentile_approx("all_n", 0.5))
        .first()[0]
    )
    sample_weight = 1 / (
        1 + F.pow(col("peak_traffic") / lit(median_traffic) / HALF_WEIGHT_TRAFFIC, 4)
    )
    return train_df.withColumn("trust", sample_weight), examples.filter(
        (minute >= holdout.cut) & (minute < holdout.last_minute)
    )
