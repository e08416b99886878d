"""Member accounts that belong together: shared usernames or emails, through any chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import simple_casefold
from starforge.operators.graph import connected_components, star_edges


def comparison_text(column: str) -> F.Column:
    """Blanks trimmed and case folded; empty text links nothing."""
    folded = simple_casefold(F.trim(F.col(column)))
    return F.when(folded != F.lit(""), folded)


def member_identity_clusters(members: DataFrame) -> DataFrame:
    keyed = members.select(
        "user_id",
        comparison_text("username").alias("_u"),
        comparison_text("email").alias("_e"),
    )
    edges = star_edges(keyed, "user_id", "_u").unionByName(star_edges(keyed, "user_id", "_e"))
    comps = connected_components(keyed.select(F.col("user_id").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )
