"""Traverse the area hierarchy from pincode areas up to their districts and states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from pingrid.execution import prepare_lookup_table
from pingrid.functions.text import (
    clean_area_name,
    clean_pincode,
    extract_embedded_pincode,
    extract_leading_pincode,
)
from pingrid.operators.extraction import clean_geography
from pingrid.vocabulary import DISTRICT_LEVEL, PINCODE_LEVEL, STATE_LEVEL

# Maximum number of areas in a traversal. This limit also terminates cycles.
MAX_DEPTH = 10

# Estimated size in bytes of a row with an id, pincode, district and state.
PLACE_BYTES = "64 + octet_length(concat_ws('', pincode, district, state))"


def filter_current(df: DataFrame) -> DataFrame:
    """Return the areas or shapes that are not retired, or all rows if the table has no history."""
    return df.filter("to_date IS NULL") if "to_date" in df.columns else df


def filter_pincode_level(df: DataFrame) -> DataFrame:
    """Return the pincode-level areas or shapes, or all rows if the table has no level column."""
    return df.filter(f"aa_order = {PINCODE_LEVEL}") if "aa_order" in df.columns else df


def with_ancestor_chain(start_areas: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``chain``: the area ``area_id`` and its current ancestors, nearest first.

    The depth is fixed, so the traversal is a single plan of self-joins rather than a loop of
    jobs. If Spark broadcasts the area table, all joins reuse the same broadcast.
    """
    nodes = filter_current(areas).selectExpr(
        "id", "struct(id, aa_in_aa_id AS parent_id, display_name, aa_order) AS node"
    )
    aliases = [f"step{depth}" for depth in range(MAX_DEPTH)]
    join_keys = ["start.area_id", *(f"{alias}.node.parent_id" for alias in aliases)]
    joins = (
        f"LEFT JOIN nodes {alias} ON {alias}.id = {join_key}"
        for alias, join_key in zip(aliases, join_keys)
    )
    chain = f"array_compact(array({', '.join(f'{alias}.node' for alias in aliases)}))"
    return areas.sparkSession.sql(
        f"""WITH nodes AS (SELECT * FROM {{nodes}})
            SELECT start.*, {chain} AS chain FROM {{starts}} start {" ".join(joins)}""",
        nodes=nodes,
        starts=start_areas,
    )


def pincode_chains(areas: DataFrame) -> DataFrame:
    """Return the ``area_id`` and ancestor ``chain`` of every current pincode area."""
    return with_ancestor_chain(
        filter_pincode_level(filter_current(areas)).selectExpr("id AS area_id"), areas
    )


def ancestor_chains(areas: DataFrame) -> DataFrame:
    """Return one row per current pincode area and ancestor, with the area itself at depth 1."""
    return (
        pincode_chains(areas)
        .selectExpr("area_id AS start_id", "posexplode(chain) AS (place, node)")
        .selectExpr(
            "start_id",
            "place + 1 AS depth",
            "node.id AS area_id",
            "node.display_name",
            "node.aa_order",
        )
    )


def _names(nodes: str) -> str:
    """Return SQL for the district and state in ``nodes``; a null level fills the next unset one."""
    name = clean_area_name("node.display_name")
    return f"""aggregate(
        {nodes},
        named_struct('district', string(NULL), 'state', string(NULL), 'done', false),
        (names, node) -> CASE
            WHEN names.done THEN names
            WHEN names.district IS NULL AND coalesce(node.aa_order = {DISTRICT_LEVEL}, true)
                THEN named_struct('district', {name}, 'state', string(NULL), 'done', false)
            WHEN coalesce(node.aa_order = {STATE_LEVEL}, true)
                THEN named_struct('district', names.district, 'state', {name}, 'done', true)
            ELSE names END)"""


def _with_place_names(chains: DataFrame) -> DataFrame:
    """Add the first pincode in ``chain``, and the district and state from its ancestors."""
    pincode = f"""coalesce({clean_pincode("node.display_name")},
        IF(node.aa_order = {PINCODE_LEVEL}, {extract_embedded_pincode("node.display_name")}, NULL))"""
    indexed_pincodes = f"transform(chain, (node, place) -> named_struct('place', place, 'code', {pincode}))"
    ancestors = "filter(chain, (node, place) -> place > _first.place)"
    return (
        chains.selectExpr(
            "*",
            f"get(filter({indexed_pincodes}, step -> step.code IS NOT NULL), 0) AS _first",
        )
        .selectExpr(
            "* EXCEPT (_first)",
            "_first.code AS pincode",
            f"{_names(ancestors)} AS _names",
        )
        .selectExpr("* EXCEPT (_names)", "_names.district", "_names.state")
    )


def flatten_hierarchy(areas: DataFrame) -> DataFrame:
    """Return the ``pincode``, ``district`` and ``state`` of every current pincode area."""
    return _with_place_names(pincode_chains(areas)).drop("chain")


def build_pincode_lookup(areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Map each pincode to ``area_id``, ``district`` and ``state``, for rows with no usable point.

    If several areas share a pincode, the lowest id with a current shape is used.
    """
    areas_with_shapes = filter_current(areas).join(
        filter_current(shapes).selectExpr("aa_id AS id"), "id", "left_semi"
    )
    start_areas = (
        areas_with_shapes.selectExpr(
            "id", f"{extract_leading_pincode('display_name')} AS pincode"
        )
        .filter("pincode IS NOT NULL")
        .groupBy("pincode")
        .agg(F.min("id").alias("area_id"))
    )
    return (
        with_ancestor_chain(start_areas, areas)
        .selectExpr("pincode", "area_id", f"{_names('chain')} AS names")
        .select("pincode", "area_id", "names.district", "names.state")
    )


def fill_from_pincode(hits: DataFrame, pincode_lookup: DataFrame) -> DataFrame:
    """Return hits with a pincode but no district or state, filled from ``build_pincode_lookup``."""
    lookup_df = prepare_lookup_table(pincode_lookup, PLACE_BYTES).selectExpr(
        "pincode", "struct(district, state) AS _known"
    )
    return (
        clean_geography(hits)
        .filter("pincode IS NOT NULL AND (district IS NULL OR state IS NULL)")
        .join(lookup_df, "pincode", "left")
        .withColumns(
            {name: coalesce(name, f"_known.{name}") for name in ("district", "state")}
        )
        .selectExpr(
            "* EXCEPT (_known)",
            "district IS NOT NULL AND state IS NOT NULL AS is_complete",
        )
    )


def audit_hierarchy(areas: DataFrame) -> DataFrame:
    """Report why each pincode area's traversal ends and whether all three place names resolve."""
    chains = _with_place_names(pincode_chains(areas)).selectExpr(
        "*", "element_at(chain, -1).parent_id AS parent_id"
    )
    is_retired = "to_date IS NOT NULL" if "to_date" in areas.columns else "false"
    parents = areas.selectExpr("id AS parent_id", f"{is_retired} AS parent_retired")
    return chains.join(parents, "parent_id", "left").selectExpr(
        "area_id",
        "size(chain) AS chain_length",
        "element_at(chain, -1).id AS last_area_id",
        """CASE WHEN size(array_distinct(chain.id)) < size(chain) THEN 'cycle'
                WHEN parent_id IS NULL THEN 'root'
                WHEN parent_retired IS NULL THEN 'missing_parent'
                WHEN parent_retired THEN 'retired_parent'
                ELSE 'too_deep' END AS end_reason""",
        "pincode IS NOT NULL AND district IS NOT NULL AND state IS NOT NULL AS is_complete",
    )


def roll_up_tree(matched_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Count rows per area, both as direct matches and as a total including its descendants."""
    counts = matched_df.groupBy("area_id").count()
    ancestors = pincode_chains(areas).selectExpr(
        "area_id", "explode(array_distinct(chain)) AS node"
    )
    return (
        counts.join(ancestors, "area_id")
        .groupBy(expr("node.id AS ancestor_id"), "node.aa_order")
        .agg(
            expr("sum(IF(node.id = area_id, count, 0)) AS direct_hits"),
            expr("sum(count) AS total_hits"),
        )
        .withColumnRenamed("ancestor_id", "area_id")
    )
