"""Keyed merge-on-read tables that store upserts as delta layers, so write cost scales with the size of the change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.versions import get_latest_records
from tallymill.sources.tables import PartitionOverwrite, StoredTable

MOST_LAYERS = 16


class LayeredTable:
    """A table with one row per ``key``, read from its highest layer. Layer 0 is the base; each upsert adds a delta.

    At ``MOST_LAYERS`` deltas, they are compacted into one layer, or into the base if they have reached half its size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.stored = StoredTable(
            spark, path, f"{schema}, layer int", ("layer",), (key,)
        )
        self._key = key

    def read(self) -> DataFrame:
        """Return the latest row per key. Only the deltas are deduplicated; the base is anti-joined on their keys."""
        return self._resolved(self.stored.read()).drop("layer")

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the base layer."""
        self.stored.replace(
            rows.hint("rebalance", self._key).withColumn("layer", F.lit(0)),
            distributed=True,
        )

    def change(self, rows: DataFrame) -> PartitionOverwrite:
        """Build the partition overwrite that a journal must apply to upsert ``rows``."""
        existing = self.stored.read()
        max_layer = (
            existing.filter("layer > 0").agg(F.zeroifnull(F.max("layer"))).first()[0]
            if self.stored.exists()
            else -1
        )
        rows = rows.withColumn("layer", F.lit(max_layer + 1))
        if max_layer < MOST_LAYERS:
            return PartitionOverwrite(self.stored, rows)
        target_layer = existing.agg(
            F.expr("int(2 * count_if(layer > 0) < count_if(layer = 0))")
        ).first()[0]
        compacted = self._resolved(
            existing.filter(F.col("layer") >= target_layer).unionByName(rows)
        )
        replaced_layers = self.stored.spark.range(
            target_layer, max_layer + 1
        ).selectExpr("int(id) AS layer")
        return PartitionOverwrite(
            self.stored,
            compacted.withColumn("layer", F.lit(target_layer)),
            may_empty=replaced_layers,
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` as a single-table ``change``. This operation is idempotent."""
        self.stored.journal().recover()
        if self.stored.exists():
            self.stored.journal().apply(self.change(rows))
        else:
            self.create(rows)

    def _resolved(self, rows: DataFrame) -> DataFrame:
        deltas = rows.filter("layer > 0")
        unchanged = rows.filter("layer = 0").join(
            deltas.select(self._key), self._key, "left_anti"
        )
        return unchanged.unionByName(get_latest_records(deltas, [self._key], "layer"))
