"""Relational building blocks: filters, joins, aggregations, ordering, unions and constraints."""

from recenseo.operators.aggregation import (
    collapse_by_min,
    count_rows,
    distinct_counts,
    exact_median_by,
    moments,
    zscore,
)
from recenseo.operators.constraints import (
    ConstraintViolation,
    check_violations,
    fk_violations,
    null_violations,
    pk_violations,
    raise_if_any,
)
from recenseo.operators.filters import (
    filter_territory,
    parser_for,
    project_variables,
    require_key,
    require_positive,
)
from recenseo.operators.joins import (
    attach_optional,
    combine_indicators,
    missing_from,
    restrict_to,
    with_global_stats,
    with_hierarchy,
)
from recenseo.operators.ordering import sort_by, top_k, top_k_per_group, with_rank
from recenseo.operators.sets import tagged_union

__all__ = [
    "ConstraintViolation",
    "attach_optional",
    "check_violations",
    "collapse_by_min",
    "combine_indicators",
    "count_rows",
    "distinct_counts",
    "exact_median_by",
    "filter_territory",
    "fk_violations",
    "missing_from",
    "moments",
    "null_violations",
    "parser_for",
    "pk_violations",
    "project_variables",
    "raise_if_any",
    "require_key",
    "require_positive",
    "restrict_to",
    "sort_by",
    "tagged_union",
    "top_k",
    "top_k_per_group",
    "with_global_stats",
    "with_hierarchy",
    "with_rank",
    "zscore",
]
