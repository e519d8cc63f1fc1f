"""DataFrame -> DataFrame building blocks shared by the table builders."""

from studypay.operators.ranking import BUCKET, HOT, assign_keys, dense_rank_within, medians_within, range_buckets, running_count
from studypay.operators.relational import (
    ensure_columns,
    first_non_null_seen,
    first_per_key,
    first_seen,
    null_safe_join,
    shuffle_order,
)

__all__ = [
    "BUCKET",
    "HOT",
    "range_buckets",
    "assign_keys",
    "dense_rank_within",
    "ensure_columns",
    "first_non_null_seen",
    "first_per_key",
    "first_seen",
    "medians_within",
    "null_safe_join",
    "running_count",
    "shuffle_order",
]
