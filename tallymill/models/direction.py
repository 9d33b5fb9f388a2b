"""Predict whether a symbol's next one-minute close will be higher, using logistic regression on order flow."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import MINUTE_MS
from tallymill.models.evaluation import HoldoutResult, compute_roc_aucs
from tallymill.operators.market.cleaning import deduplicate_trades, filter_valid_trades
from tallymill.operators.market.series import build_minute_bars, symbol_window
from tallymill.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = (
    "buy_share",
    "previous_buy_share",
    "own_move",
    "move_since_previous",
    "close_over_average",
)

# Log returns saturate beyond roughly this value, so a price spike has no more influence than a large ordinary move.
TYPICAL_MOVE = 0.001
REGULARIZATION = 0.01


def _scaled_log_return(price: Column, base_price: Column) -> Column:
    return F.zeroifnull(F.tanh((F.log(price) - F.log(base_price)) / TYPICAL_MOVE))


def build_candle_features(trades: DataFrame) -> DataFrame:
    """Build ``FEATURES`` (known at the close) and the label ``went_up`` (after ``next_time``) per traded minute."""
    window, close = symbol_window(), F.col("close")
    buy_share = F.expr("buy_quantity / (buy_quantity + sell_quantity)")
    return build_minute_bars(deduplicate_trades(filter_valid_trades(trades))).select(
        "symbol",
        "open_time",
        buy_share.alias("buy_share"),
        F.lag(buy_share, default=0.5).over(window).alias("previous_buy_share"),
        _scaled_log_return(close, F.col("open")).alias("own_move"),
        _scaled_log_return(close, F.lag(close).over(window)).alias(
            "move_since_previous"
        ),
        _scaled_log_return(close, F.expr("value / volume")).alias("close_over_average"),
        F.lead("open_time").over(window).alias("next_time"),
        (F.lead(close).over(window) > close).alias("went_up"),
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the probability of ``went_up`` as a column expression; 0.5 if a class is missing."""
    if train_df.select("went_up").distinct().count() < 2:
        return F.lit(0.5)
    features = array_to_vector(F.array(*FEATURES)).alias("features")
    labelled = train_df.select(features, F.expr("double(went_up) AS label"))
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(labelled)
    terms = (
        weight * F.col(name)
        for weight, name in zip(model.coefficients.toArray().tolist(), FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_direction(trades: DataFrame, train_before_ms: int) -> HoldoutResult:
    """Train on the trades before ``train_before_ms`` and predict ``p_up`` for every candle from then on.

    The metrics are the holdout ROC AUC of the model and, as a baseline, of the buy share alone.
    """
    candles = materialize(build_candle_features(trades))
    # Avoid label leakage: the label comes from the next candle, which must also close before the holdout period.
    p_up = _fit(candles.filter(F.col("next_time") + MINUTE_MS <= train_before_ms))
    scored = candles.filter(F.col("open_time") >= train_before_ms).withColumn(
        "p_up", p_up
    )
    metrics = dict(
        zip(
            ("roc_area", "buy_share_roc_area"),
            compute_roc_aucs(scored, "went_up", "p_up", "buy_share"),
        )
    )
    logger.info("Candle direction on the held-out days: %s", metrics)
    return HoldoutResult(
        scored.select("symbol", "open_time", "went_up", "p_up"), metrics
    )
