"""Detect skewed keys and salt them to distribute their rows across tasks.

Adaptive query execution cannot split a window partition, and it detects join skew from compressed
size, which misses hot keys whose rows compress well. Skew is therefore detected from row counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from eventfold.functions.frames import literal_rows
from eventfold.functions.names import column

SALT = "_salt"

# Counting rows per hash bucket bounds the data collected and broadcast, regardless of input size.
N_BUCKETS = 2**16
MIN_PIECE_ROWS = 50_000


class Salts:
    """Salts skewed hash buckets to limit the number of rows per (key, salt) pair.

    Each salt covers about `MIN_PIECE_ROWS` rows or four times the mean bucket size, whichever is
    larger. Salts are derived from the input partition ID, so they are stable across task retries.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        # Equal values of different types hash differently, so cast summary keys to the input types.
        typed_keys = [column(key).try_cast(df.schema[key].dataType) for key in keys]
        self._bucket = pmod(F.hash(*typed_keys), lit(N_BUCKETS))
        large_buckets = (
            df.groupBy(self._bucket)
            .count()
            .filter(col("count") > MIN_PIECE_ROWS)
            .collect()
        )
        rows_per_salt = max(
            MIN_PIECE_ROWS, 4 * sum(n_rows for _, n_rows in large_buckets) / N_BUCKETS
        )
        self._pieces = [
            (bucket, math.ceil(n / rows_per_salt))
            for bucket, n in large_buckets
            if n > rows_per_salt
        ]

    @property
    def are_needed(self) -> bool:
        """Whether any bucket is skewed enough to need salting."""
        return bool(self._pieces)

    def heavy(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to skewed buckets."""
        return self._with_pieces(df, "left_semi")

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        return self._salted(df, spark_partition_id() % col("_pieces"))

    def repeat(self, summary_df: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salt values."""
        return self._salted(summary_df, explode(sequence(lit(0), col("_pieces") - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self.are_needed:
            return df.withColumn(SALT, lit(0))
        joined_df = self._with_pieces(df, "left").fillna({"_pieces": 1})
        return joined_df.withColumn(SALT, salt).drop("_bucket", "_pieces")

    def _with_pieces(self, df: DataFrame, how: str) -> DataFrame:
        salt_counts_df = literal_rows(
            df.sparkSession, self._pieces, "_bucket INT, _pieces INT"
        )
        return df.join(broadcast(salt_counts_df), self._bucket == col("_bucket"), how)
