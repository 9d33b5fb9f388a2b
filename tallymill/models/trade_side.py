"""Classify trades with a missing maker flag as buys or sells, based on neighbouring prices.

The classic tick rule classifies a trade as a sell if the latest price change was a downtick. The model refines it with
features of neighbouring trades: fills within one millisecond usually belong to one order, which moves the price in
its direction. The features have low cardinality, so the model is simply the sell rate for each feature combination.
"""

import logging

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.trades import TRADE_KEY, TRADE_ORDER, trade_side
from tallymill.models.evaluation import HoldoutResult
from tallymill.operators.market.cleaning import (
    build_trade_sequence,
    filter_valid_trades,
)
from tallymill.operators.ordering import with_running_max, with_neighbours
from tallymill.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ("tick", "change", "next_change", "with_previous", "with_next")

# Prior probability that the tick rule is correct, and the prior's weight as a pseudo-count of trades.
PRIOR_CONFIDENCE = 0.8
PRIOR_TRADES = 20


def build_side_features(trades: DataFrame) -> DataFrame:
    """Return valid, deduplicated trades with ``FEATURES`` derived only from prices and timestamps, never from flags."""
    price = F.col("price")
    timestamp = F.col("timestamp")

    def build_neighbour_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "change": F.zeroifnull(F.signum(price - F.lag(price).over(window))).cast(
                "int"
            ),
            "next_change": F.zeroifnull(
                F.signum(F.lead(price).over(window) - price)
            ).cast("int"),
            "with_previous": timestamp.eqNullSafe(F.lag(timestamp).over(window)),
            "with_next": timestamp.eqNullSafe(F.lead(timestamp).over(window)),
        }

    sequence = build_trade_sequence(
        filter_valid_trades(trades), "price", "is_buyer_maker"
    )
    price_changes = with_neighbours(
        sequence, ["symbol"], TRADE_ORDER, 1, build_neighbour_features
    )
    nonzero_change = F.when(F.col("change") != 0, F.struct(*TRADE_ORDER, "change"))
    return (
        with_running_max(
            price_changes, ["symbol"], TRADE_ORDER, latest_move=nonzero_change
        )
        .withColumn("tick", F.zeroifnull("latest_move.change"))
        .select(*TRADE_KEY, "timestamp", "is_buyer_maker", *FEATURES)
    )


def impute_sides(trades: DataFrame, train_before_ms: int) -> HoldoutResult:
    """Train on labelled trades before ``train_before_ms`` and predict the sell probability of all other trades.

    The metrics are the accuracy of the model and of the tick rule baseline on the labelled holdout trades.
    """
    features = materialize(build_side_features(trades))
    is_training = F.isnotnull("is_buyer_maker") & (F.col("timestamp") < train_before_ms)
    training_counts = (
        features.filter(is_training)
        .groupBy(*FEATURES)
        .agg(F.count_if("is_buyer_maker").alias("sells"), F.count("*").alias("seen"))
    )
    tick_rule_prediction = F.col("tick") < 0
    prior = F.when(tick_rule_prediction, PRIOR_CONFIDENCE).otherwise(
        1 - PRIOR_CONFIDENCE
    )
    p_sell = (F.zeroifnull("sells") + PRIOR_TRADES * prior) / (
        F.zeroifnull("seen") + PRIOR_TRADES
    )
    # Safe to broadcast: three signs and two booleans give at most 108 feature combinations.
    scored = features.filter(~is_training).join(
        F.broadcast(training_counts), list(FEATURES), "left"
    )
    actual = F.col("is_buyer_maker")
    model_prediction = p_sell >= 0.5
    accuracies = scored.agg(
        F.avg((model_prediction == actual).cast("int")).alias("accuracy"),
        F.avg((tick_rule_prediction == actual).cast("int")).alias("tick_rule_accuracy"),
    )
    metrics = accuracies.first().asDict()
    logger.info("Trade sides on the held-out days: %s", metrics)
    predictions = scored.select(
        *TRADE_KEY,
        actual.alias("actual"),
        p_sell.alias("p_sell"),
        trade_side(model_prediction).alias("predicted_side")
    )
    return HoldoutResult(predictions, metrics)
