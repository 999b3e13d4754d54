"""Person identity resolution: connected components over shared identifiers.

Two person records are linked when their tax ids, reduced to digits, are
equal and non-empty, or their phones, reduced to digits, are equal and at
least 8 digits long. An identity is a connected component of those links;
its id is the smallest person_id in it.

The graph is kept bipartite -- person to identifier -- so a tax id or phone
shared by many records costs one edge per record, never one per pair.
Labels then spread by alternating minimum steps until nothing changes:

1. each identifier takes the smallest label of its persons;
2. each person takes the smallest label of its identifiers (or keeps its own);
3. each person jumps to the previous round's label of its new label (a
   label is always the id of a person in the same component), which
   shortcuts chains of labels, so long chains of linked records settle in
   far fewer rounds than their length. The jump reads the checkpointed
   labels of the previous round, so no round computes its plan twice.

Steps 1 and 2 are aggregates with map-side partial steps, so an identifier
held by a third of the rows is reduced per task before the shuffle, and the
joins feeding them are split by adaptive execution when skewed. The loop
runs until no label changes (no iteration cap), and the label table is
checkpointed to the session's checkpoint folder every round, so the plan
stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.functions.text import digits_only
from leaselake.session import checkpoint_dir

MIN_PHONE_DIGITS = 8


def identity_links(people: DataFrame, person_col: str = "person_id") -> DataFrame:
    """Distinct ``(person_id, identifier)`` edges; identifiers are tagged by
    kind so a tax id never matches a phone."""
    tax = digits_only("tax_id")
    phone = digits_only("phone")
    by_tax = people.where(tax.isNotNull() & (F.length(tax) > 0)).select(
        F.col(person_col).alias("person_id"), F.concat(F.lit("tax:"), tax).alias("identifier")
    )
    by_phone = people.where(phone.isNotNull() & (F.length(phone) >= MIN_PHONE_DIGITS)).select(
        F.col(person_col).alias("person_id"), F.concat(F.lit("phone:"), phone).alias("identifier")
    )
    return by_tax.unionByName(by_phone).where(F.col("person_id").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in a bipartite graph.

    ``nodes`` has ``person_id``; ``edges`` has ``(person_id, identifier)``.
    Returns ``(person_id, cluster_id)`` for every distinct node.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = nodes.select("person_id").distinct().withColumn("label", F.col("person_id")).checkpoint(eager=True)
    while True:
        id_label = (
            edges.join(labels, "person_id")
            .groupBy("identifier")
            .agg(F.min("label").alias("id_label"))
        )
        reached = (
            edges.join(id_label, "identifier")
            .groupBy("person_id")
            .agg(F.min("id_label").alias("reached"))
        )
        propagated = labels.join(reached, "person_id", "left").select(
            "person_id",
            F.col("label").alias("old_label"),
            F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label"),
        )
        of_label = labels.select(F.col("person_id").alias("_pid"), F.col("label").alias("_label_of_label"))
        updated = (
            propagated.join(of_label, propagated["label"] == of_label["_pid"], "left")
            .select(
                "person_id",
                "old_label",
                F.least(F.col("label"), F.coalesce(F.col("_label_of_label"), F.col("label"))).alias("label"),
            )
            .checkpoint(eager=True)
        )
        if updated.where(F.col("label") < F.col("old_label")).limit(1).count() == 0:
            return updated.select("person_id", F.col("label").alias("cluster_id"))
        labels = updated.drop("old_label")


def identity_clusters(people: DataFrame) -> DataFrame:
    """``(person_id, cluster_id)`` for every distinct person_id of ``people``
    (a table with person_id, tax_id and phone); an unlinked person is its
    own cluster and NULL identifiers never link."""
    nodes = people.where(F.col("person_id").isNotNull()).select("person_id")
    return connected_components(nodes, identity_links(people))
