"""Holdout predictions and evaluation metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCORE_STEPS = 10_000


class HoldoutResult(NamedTuple):
    """Predictions and metrics for a holdout set. A metric is ``None`` if there are no examples to compute it from."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def compute_roc_aucs(
    df: DataFrame, label_col: str, *score_cols: str
) -> list[float | None]:
    """Compute the ROC AUC of each of ``score_cols`` (values in [0, 1]), ignoring rows with a null ``label_col``.

    Scores are binned to four decimal places, so only a bounded histogram is collected to the driver.
    """
    bins = F.array(
        *(F.floor(F.col(score_col) * _SCORE_STEPS) for score_col in score_cols)
    )
    histogram = (
        df.where(F.isnotnull(label_col))
        .select(label_col, F.posexplode(bins).alias("score_no", "step"))
        .groupBy("score_no", "step")
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("step")
    )
    aucs = []
    for score_index in range(len(score_cols)):
        counts = histogram[histogram.score_no == score_index].astype(float)
        num_pairs = counts.positives.sum() * counts.negatives.sum()
        negatives_below = counts.negatives.cumsum() - counts.negatives / 2
        aucs.append(
            float(counts.positives @ negatives_below / num_pairs) if num_pairs else None
        )
    return aucs
