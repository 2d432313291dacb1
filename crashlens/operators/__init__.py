"""Schema-independent building blocks of the analyses."""
from crashlens.operators.distinct import (
    count_by,
    count_distinct,
    count_distinct_by,
    count_rows,
    distinct_rows,
)
from crashlens.operators.joins import anti_join_null_safe, drop_null_keys, left_join_null_safe
from crashlens.operators.ranking import (
    count_above,
    first_by,
    rank_between,
    rank_by_levels,
    top_k_with_ties,
    top_per_group,
    with_rank,
)

__all__ = [
    "anti_join_null_safe",
    "left_join_null_safe",
    "count_above",
    "count_by",
    "count_distinct",
    "count_distinct_by",
    "count_rows",
    "distinct_rows",
    "drop_null_keys",
    "first_by",
    "rank_between",
    "rank_by_levels",
    "top_k_with_ties",
    "top_per_group",
    "with_rank",
]
