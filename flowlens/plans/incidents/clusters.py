"""Clustering of failing customer and region hours into incidents.

A single fault produces failing hours for a region and for every affected customer. Two failing
hours are linked if they are consecutive for the same subject, or if a customer had failures in a
region during an hour when both were failing. An incident is a connected component of this graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import flow_sum_aggs, has_failures, is_mostly_failing
from flowlens.functions.times import HOUR, slot_start, time_slot
from flowlens.operators.components import connected_components
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.runs import label_runs
from flowlens.operators.subjects import aggregate_by_subject
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

_SUBJECT_COLUMNS = {"customer": "customer_id", "region": "region_code"}


def cluster_incidents(flows: DataFrame) -> DataFrame:
    """Return one row per subject and failing hour, with its incident's first member and size.

    Each subject's consecutive failing hours are first merged into one node. Node IDs begin with the
    start hour, so the minimum node in a component is the incident's first member.
    """
    flows_with_hour = flows.withColumn("hour", time_slot("bucket_ts", HOUR))
    failing_totals = aggregate_by_subject(
        flows_with_hour, _SUBJECT_COLUMNS, flow_sum_aggs(), keys=["hour"]
    ).filter(F.col("subject").isNotNull() & is_mostly_failing())
    failing_hours = checkpoint(
        label_runs(failing_totals, ["kind", "subject"], "hour").select(
            "kind",
            "subject",
            "hour",
            F.struct("run_start", "kind", "subject").alias("node"),
        )
    )
    members = checkpoint(
        _with_components(
            failing_hours, checkpoint(_build_edges(flows_with_hour, failing_hours))
        )
    )
    incidents = members.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("incident_size")
    )
    return members.join(incidents, "component").select(
        "kind",
        "subject",
        slot_start("hour", HOUR).alias("hour_ts"),
        slot_start("first.run_start", HOUR).alias("incident_ts"),
        F.col("first.kind").alias("incident_kind"),
        F.col("first.subject").alias("incident_subject"),
        "incident_size",
    )


def _with_components(failing_hours: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component.

    Each customer node is contracted into an adjacent region node, which inherits its other edges.
    The iterative search therefore runs on region nodes only, regardless of the number of customers.
    """
    anchors = edges.groupBy("customer_node").agg(F.min("region_node").alias("anchor"))
    roots = connected_components(
        edges.join(anchors, "customer_node").drop("customer_node")
    )
    return (
        failing_hours.join(anchors.toDF("node", "anchor"), "node", "left")
        .withColumn("anchor", F.coalesce("anchor", "node"))
        .join(roots.toDF("anchor", "root"), "anchor", "left")
        .select(*failing_hours.columns, F.coalesce("root", "anchor").alias("component"))
    )


def _build_edges(flows: DataFrame, failing_hours: DataFrame) -> DataFrame:
    """Return edges between customer and region nodes that share a failed flow."""

    def select_nodes(kind: str) -> DataFrame:
        return failing_hours.filter(F.col("kind") == kind).select(
            F.col("subject").alias(_SUBJECT_COLUMNS[kind]),
            "hour",
            F.col("node").alias(f"{kind}_node"),
        )

    return (
        flows.filter(has_failures())
        .join(broadcast_if_small(select_nodes("region")), ["region_code", "hour"])
        .select(F.col("customer_id").cast("string"), "hour", "region_node")
        .distinct()
        .join(select_nodes("customer"), ["customer_id", "hour"])
        .select("customer_node", "region_node")
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related failing hours of customers and regions into incidents."""
    return cluster_incidents(Tables(spark, data_dir).flows())
