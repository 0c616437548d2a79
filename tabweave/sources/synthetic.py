"""Synthetic demo data with known relationships between columns, for trying the jobs at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.execution import choose_num_partitions
from tabweave.functions.columns import KEY
from tabweave.functions.hashing import SEED, standard_normal

NUM_NORMALS = 13

# Each column is an expression over independent standard normals: z1 to z4 are shared factors, the rest are noise.
CORRELATED_COLUMN_EXPRS = {
    "feature_1": "z1",
    "feature_2": "0.8 * z1 + 0.2 * z5",
    "feature_3": "z2",
    "feature_4": "0.7 * z2 + 0.3 * z1 + 0.1 * z6",
    "feature_5": "z3",
    "feature_6": "0.9 * z3 + 0.1 * z7",
    "feature_7": "z4",
    "feature_8": "0.6 * z4 + 0.4 * z3",
    "feature_9": "z8",
    "feature_10": "z9",
    "feature_11": "z1 * z2",
    "feature_12": "sin(z1) + 0.1 * z10",
    "feature_13": "exp(0.1 * z3) + 0.1 * z11",
    "feature_14": "z4 * z4 + 0.1 * z12",
    "feature_15": "(z1 + z2 + z3) / 3",
    "target": "0.3 * z1 + 0.2 * z2 + 0.25 * z3 + 0.25 * z4 + 0.1 * z13",
}


def generate_demo_table(
    spark: SparkSession,
    num_rows: int = 1000,
    seed: int = SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generate a zero-based ``row_id``, 15 features and a target. Values depend only on the seed and the row id."""
    if num_rows < 0:
        raise ValueError(f"The number of rows cannot be negative: {num_rows}")
    partitions = num_partitions or choose_num_partitions(
        spark, num_rows, min_rows=10_000, max_rows=2_000_000
    )
    normals = [
        standard_normal(F.col("id"), draw, seed).alias(f"z{draw}")
        for draw in range(1, NUM_NORMALS + 1)
    ]
    return (
        spark.range(0, num_rows, numPartitions=partitions)
        .select(F.col("id").alias(KEY), *normals)
        .selectExpr(
            KEY,
            *(f"{expr} AS {name}" for name, expr in CORRELATED_COLUMN_EXPRS.items()),
        )
    )
