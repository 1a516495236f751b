"""Row numbering for a few very large groups, without sending a whole group to a single task."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.session import shuffle_partitions


def unused_name(hint: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{hint}_{uuid.uuid4().hex[:12]}"


def with_gapless_rank(
    df: DataFrame, group_col: str, id_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 0, in a pseudorandom order that depends only on ``id_cols``.

    Rows are ordered by a hash whose leading bits split each group into even buckets. A row's rank is its rank within
    its bucket plus the sizes of the preceding buckets. ``df`` is scanned twice, once for only the group and id columns.
    """
    bucket, key, offset = map(unused_name, ("slice", "cell", "before"))
    id_hash = F.xxhash64(F.lit("rank"), *id_cols)
    bucketed = df.withColumn(
        bucket,
        F.shiftright(
            id_hash, 64 - shuffle_partitions(df.sparkSession).bit_length() - 1
        ),
    )
    bucketed = bucketed.withColumn(
        key, F.struct(F.col(group_col).alias("group"), F.col(bucket).alias("slice"))
    )

    group_window = Window.partitionBy(f"{key}.group").orderBy(f"{key}.slice")
    bucket_sizes = bucketed.groupBy(key).count()
    offsets = bucket_sizes.select(
        key, (F.sum("count").over(group_window) - F.col("count")).alias(offset)
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy(key).orderBy(id_hash, *id_cols)
    )
    return (
        bucketed.join(offsets, key)
        .withColumn(rank_col, F.col(offset) + bucket_rank - 1)
        .drop(bucket, key, offset)
    )
