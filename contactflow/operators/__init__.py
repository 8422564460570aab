"""DataFrame operators: projections, filters, lookups, counts and unions."""

from contactflow.operators.relational import (
    all_of,
    append_columns,
    count_by_key,
    in_list,
    inner_lookup,
    left_lookup,
    not_in_list,
    project_rename,
    tag_and_pad,
    union_all,
    usable_phone,
)

__all__ = [
    "all_of", "append_columns", "count_by_key", "in_list", "inner_lookup",
    "left_lookup", "not_in_list", "project_rename", "tag_and_pad",
    "union_all", "usable_phone",
]
