"""Deterministic random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.scratch import write_through

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of each stratum without replacement, rounded to the nearest row with a minimum of one.

    The rows with the lowest hashes of their unique ``key`` are selected, so the sample doesn't depend
    on input order or partitioning. Hashes are bucketed by their leading bits and counted. Only the
    lowest buckets are sorted, each independently, which avoids sorting a whole stratum.

    Adds ``stratum_size`` and ``weight``, the number of rows that each sampled row represents.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The fraction to draw must be above 0 and at most 1, not {fraction}"
        )
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed = df.withColumns(
        {"_lot": key_hash, "_bucket": F.shiftright(key_hash, 64 - _BUCKET_BITS)}
    )
    stratum_window = Window.partitionBy(*strata)
    lowest_buckets = (
        hashed.groupBy(*strata, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_earlier",
            F.sum("_rows").over(stratum_window.orderBy("_bucket")) - F.col("_rows"),
        )
        .withColumn(
            "_quota", F.greatest(F.round(F.col("stratum_size") * fraction), F.lit(1))
        )
        .filter("_earlier < _quota")
    )
    rank = F.col("_earlier") + F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_lot", key)
    )
    return (
        lookup(hashed, write_through(lowest_buckets), [*strata, "_bucket"], "inner")
        .withColumn("_rank", rank)
        .filter("_rank <= _quota")
        .select(
            *df.columns,
            "stratum_size",
            (F.col("stratum_size") / F.col("_quota")).alias("weight"),
        )
    )
