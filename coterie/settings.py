"""Size limits read from the Spark config. They select execution plans without affecting exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit that can be overridden in the Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Components up to this many edges are packed into tasks; larger ones use distributed joins.
TASK_EDGES = ConfigLimit("spark.coterie.taskEdges", 1_000_000)

# A join key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.coterie.hotKeyRows", 250_000)

# An item with more rows than this is excluded from the pair join, provided no pairs are lost.
POPULAR_ITEM_ROWS = ConfigLimit("spark.coterie.popularItemRows", 512)

# Join-based search batches its source vertices to reach about this many source-vertex pairs per batch.
SEARCH_PAIRS = ConfigLimit("spark.coterie.searchPairs", 5_000_000_000)

# Join-based search uses shortcuts when a chain of degree-2 vertices is longer than this.
CHAIN_VERTICES = ConfigLimit("spark.coterie.chainVertices", 32)

# A component whose vertices * edges exceeds this is rescored across multiple tasks. Below this limit,
# a single task is faster than a round of Spark jobs.
PIECE_WORK = ConfigLimit("spark.coterie.pieceWork", 8_000_000)

# Lockstep group search does not replicate user item lists longer than this.
LIST_ITEMS = ConfigLimit("spark.coterie.listItems", 512)

# A distance index update that is still propagating after this many hops falls back to a full rebuild.
REPAIR_PASSES = ConfigLimit("spark.coterie.repairPasses", 32)

# Stored tables are split into buckets of about this many rows, so a small batch reads only a subset.
BUCKET_ROWS = ConfigLimit("spark.coterie.bucketRows", 1_000_000)
