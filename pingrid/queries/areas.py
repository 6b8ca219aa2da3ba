"""Area hierarchy queries, including district and state lookups that need no coordinates."""

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import repartition_if_small
from pingrid.functions.points import point_key
from pingrid.functions.text import clean_area_name, clean_pincode
from pingrid.operators import hierarchy
from pingrid.plans import Dataflow
from pingrid.queries.context import read


def _build_pincode_lookup(flow: Dataflow) -> DataFrame:
    return hierarchy.build_pincode_lookup(*flow.map_tables())


def clean_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the leading pincode from each area name."""
    name_expr = f"{clean_area_name('display_name')} AS clean_name"
    return read(spark, data_dir, "admin_areas").selectExpr("id", name_expr)


def ancestor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ancestor chain of each current pincode area, one row per traversal step."""
    return hierarchy.ancestor_chains(read(spark, data_dir, "admin_areas"))


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pincode, district and state of each current pincode area."""
    return hierarchy.flatten_hierarchy(read(spark, data_dir, "admin_areas"))


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each ancestor chain ends, to detect cycles, broken links and excessive depth."""
    return hierarchy.audit_hierarchy(read(spark, data_dir, "admin_areas"))


def lookup_by_pincode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the area, district and state of each pincode in the stored hits, by name only."""
    flow = Dataflow.from_folder(spark, data_dir)
    pincodes = (
        flow.stored_hits().selectExpr(f"{clean_pincode('pincode')} AS pincode").dropna()
    )
    return pincodes.distinct().join(_build_pincode_lookup(flow), "pincode", "left")


def fill_from_pincode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored hits with a pincode but a missing district or state, filled where possible."""
    flow = Dataflow.from_folder(spark, data_dir)
    return hierarchy.fill_from_pincode(
        flow.stored_hits(), _build_pincode_lookup(flow)
    ).select(
        "bunit_id",
        "latitude",
        "longitude",
        "created_at",
        "pincode",
        "district",
        "state",
        "is_complete",
    )


def area_subtree_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hits by area id to every level of the hierarchy."""
    flow = Dataflow.from_folder(spark, data_dir)
    matched = flow.grid.with_area(
        repartition_if_small(flow.stored_hits()).selectExpr(*point_key())
    )
    return hierarchy.roll_up_tree(matched, flow.inputs["admin_areas"])
