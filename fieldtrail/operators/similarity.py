"""Detection of duplicate and near-duplicate mappings by the physical columns they read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.operators import wiring
from fieldtrail.operators.relational import add_columns, aggregate_by, union_all
from fieldtrail.operators.skew import balanced_join, plan_lookup, salted_lookup_join
from fieldtrail.runtime.scratch import materialize

_FLOAT_TOLERANCE = "1e-9"


def find_similar_mappings(mappings_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return mapping pairs whose physical column sets have Jaccard similarity >= ``threshold``.

    The result is exact. Mappings are deduplicated by footprint (a hash of the column set) before
    comparison and expanded into pairs only at the end, where each pair is an output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    footprints_df = materialize(
        _compute_footprints(mappings_df).filter("array_size(columns) > 0")
    )
    distinct_df = materialize(
        aggregate_by(
            footprints_df, ["footprint"], columns="first(columns)", maps="count(*)"
        )
    )
    exact_matches_df = distinct_df.filter("maps > 1").selectExpr(
        "footprint AS a",
        "footprint AS b",
        "array_size(columns) AS shared",
        "1D AS similarity",
    )
    matches_df = materialize(
        union_all(
            [_find_similar_footprints(distinct_df, float(threshold)), exact_matches_df]
        )
    )
    with_id_a_df = balanced_join(
        matches_df, footprints_df.selectExpr("footprint AS a", "map_id AS id_a"), "a"
    )
    pairs_df = balanced_join(
        with_id_a_df, footprints_df.selectExpr("footprint AS b", "map_id AS id_b"), "b"
    )
    return pairs_df.filter("a <> b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS map_a",
        "greatest(id_a, id_b) AS map_b",
        "bigint(shared) AS shared_columns",
        "similarity",
    )


def group_duplicate_mappings(mappings_df: DataFrame) -> DataFrame:
    """Group mappings with identical column sets, labeling each with its group's minimum ID and size.

    A mapping without physical columns forms its own group. Unlike a list of pairs, the output grows
    linearly with the number of duplicates.
    """
    footprints_df = materialize(
        _compute_footprints(mappings_df).selectExpr(
            "map_id",
            "bigint(array_size(columns)) AS footprint_columns",
            "struct(footprint, IF(footprint_columns = 0, map_id, '') AS alone) AS likeness",
        )
    )
    groups_df = aggregate_by(
        footprints_df, ["likeness"], group_id="min(map_id)", group_size="count(*)"
    )
    joined_df = salted_lookup_join(footprints_df, groups_df, ["likeness"], ["map_id"])
    return joined_df.select("map_id", "group_id", "group_size", "footprint_columns")


def _compute_footprints(mappings_df: DataFrame) -> DataFrame:
    """Return each mapping's distinct physical ``columns`` and their hash as ``footprint``."""
    column_sets_df = wiring.with_declared_columns(mappings_df).selectExpr(
        "map_id", "array_distinct(declared.guid) AS columns"
    )
    # Declared columns are sorted by GUID, so equal sets have equal hashes.
    return add_columns(column_sets_df, footprint="sha2(concat_ws('', columns), 256)")


def _find_similar_footprints(footprints_df: DataFrame, threshold: float) -> DataFrame:
    """Return footprint pairs that meet ``threshold``, as ``a``, ``b``, ``shared`` and ``similarity``."""
    pairs_df = materialize(_find_candidate_pairs(footprints_df, threshold))
    lookup_plan = plan_lookup(pairs_df, "a", "b")
    for side in "ab":
        columns_df = footprints_df.selectExpr(
            f"footprint AS {side}", f"columns AS of_{side}"
        )
        pairs_df = lookup_plan.on(side).join(pairs_df, columns_df)
    scored_df = add_columns(
        pairs_df,
        shared="array_size(array_intersect(of_a, of_b))",
        similarity="shared / (array_size(of_a) + array_size(of_b) - shared)",
    )
    return scored_df.filter(f"similarity >= {threshold}D").select(
        "a", "b", "shared", "similarity"
    )


def _find_candidate_pairs(footprints_df: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by prefix filtering: similar sets must share one of their rarest columns.

    With columns sorted by ascending frequency, the first column that two similar sets share must be
    followed by enough columns in both to reach the required overlap. A column that most mappings use
    sorts last and so generates no candidates (Xiao, Wang, Lin and Yu, "Efficient similarity joins
    for near duplicate detection", 2008).
    """
    exploded_df = footprints_df.selectExpr("footprint", "explode(columns) AS guid")
    frequencies_df = aggregate_by(exploded_df, ["guid"], users="count(*)")
    sorted_df = aggregate_by(
        salted_lookup_join(exploded_df, frequencies_df, ["guid"], ["footprint"]),
        ["footprint"],
        columns="sort_array(collect_list(struct(users, guid)))",
    )
    positions_df = sorted_df.selectExpr(
        "footprint",
        "array_size(columns) AS size",
        "posexplode(columns) AS (position, use)",
    ).selectExpr("footprint", "size", "size - position AS rest", "use.*")
    prefix_df = materialize(
        positions_df.filter(
            f"users > 1 AND rest >= {threshold}D * size - {_FLOAT_TOLERANCE}"
        )
    )

    overlap_ratio = threshold / (1 + threshold)
    short_prefix_df = prefix_df.filter(
        f"rest >= {2 * overlap_ratio}D * size - {_FLOAT_TOLERANCE}"
    )
    pairs_df = balanced_join(
        short_prefix_df.selectExpr(
            "guid", "footprint AS a", "size AS size_a", "rest AS rest_a"
        ),
        prefix_df.selectExpr(
            "guid", "footprint AS b", "size AS size_b", "rest AS rest_b"
        ),
        "guid",
    )
    ordered_pairs_df = pairs_df.filter("size_a < size_b OR (size_a = size_b AND a < b)")
    positional_filter = f"least(rest_a, rest_b) >= {overlap_ratio}D * (size_a + size_b) - {_FLOAT_TOLERANCE}"
    return ordered_pairs_df.filter(positional_filter).select("a", "b").distinct()
