"""Patient identity clusters: billable bookings linked by a shared record number or a
shared (normalized name, date of birth) pair, closed under chains.

Connected components by min-label propagation over the booking-key graph: each
booking points at up to two key nodes (never all pairs within a group).  A round takes
each key's smallest booking label and offers it both to the key's bookings and to the
bookings their labels name (hooking whole trees), then jumps: a booking also takes the
label that its label's booking held.  Long chains thus settle in a number of rounds
that grows far slower than their length.  It repeats until no label changes.  Every
round is written to the shared folder, cutting lineage so that a lost executor
recomputes one round, not all of them.  A key held by a third of all bookings is
pre-aggregated map-side, and the edge join on it is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fx
from farebox.plans.invoice import billable_attributes, load_inputs
from farebox.session import run_dir


def name_key(name):
    """Lower-cased name with outer white space trimmed and inner runs collapsed."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))


def patient_keys(patients: DataFrame) -> DataFrame:
    """Edges (ID, key) from bookings to the identifiers they carry."""
    csn = F.trim(F.col("CSN_MRN"))
    nk = name_key(F.col("Patient_Name"))
    by_record = patients.where(csn != "").select("ID", F.concat(F.lit("r:"), csn).alias("key"))
    by_person = patients.where((nk != "") & (F.col("dob_value") != "")).select(
        "ID", F.concat(F.lit("p:"), nk, F.lit("\u0000"), F.col("dob_value")).alias("key")
    )
    return by_record.unionByName(by_person)


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``ID``; ``edges`` has ``ID`` and ``key``.  Returns ``ID, label``.
    Labels only decrease and always name a node of the same component, so the rounds
    always settle, on the component's smallest id.
    """
    spark = nodes.sparkSession
    edges_path = f"{work_dir}/edges"
    edges.write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    labels = nodes.select("ID", F.col("ID").alias("label"))
    round_no = 0
    while True:
        linked = edges.join(labels, "ID")
        key_label = linked.groupBy("key").agg(F.min("label").alias("key_label"))
        # A key's smallest label goes to each member and to the node that member's
        # label names, so a whole tree of labels moves at once.
        offered = (
            linked.join(key_label, "key")
            .select(F.explode(F.array("ID", "label")).alias("ID"), "key_label")
            .groupBy("ID")
            .agg(F.min("key_label").alias("offer"))
        )
        propagated = labels.join(offered, "ID", "left").select(
            "ID",
            F.col("label").alias("old_label"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        # The jump reads last round's labels: the label of a node is in its component,
        # so the label that node held is too.  A giant component makes one label hot;
        # the left side of this join is the one adaptive skew handling splits.
        held = labels.select(F.col("ID").alias("label"), F.col("label").alias("held"))
        jumped = F.least(F.col("label"), F.coalesce(F.col("held"), F.col("label")))
        updated = propagated.join(held, "label", "left").select(
            "ID", jumped.alias("label"), (jumped < F.col("old_label")).alias("changed")
        )
        path = f"{work_dir}/round-{round_no:04d}"
        updated.write.parquet(path)
        stored = spark.read.parquet(path)
        changed = stored.where("changed").limit(1).count()
        labels = stored.select("ID", "label")
        if changed == 0:
            return labels
        round_no += 1


def run_patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each billable booking with its patient cluster (smallest ID) and cluster size."""
    posts, meta = load_inputs(spark, tables_dir)
    form = F.col("form_element_field")
    patients = billable_attributes(posts, meta).select(
        "ID",
        fx.patient_name(form).alias("Patient_Name"),
        fx.form_answer(form, 2).alias("dob_value"),
        fx.form_answer(form, 3).alias("CSN_MRN"),
    )
    work = run_dir(spark, "identity")
    nodes_path = f"{work}/nodes"
    patients.write.parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)
    labels = connected_components(nodes.select("ID"), patient_keys(nodes), work)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("ID", F.col("label").alias("cluster_id"), "cluster_size")
