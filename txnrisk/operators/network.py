"""Graph-based fraud analysis: shared-IP account rings and risk propagation over the payment graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.numeric import ratio_or_zero
from txnrisk.operators.skew import find_hot_keys, with_group_aggregates
from txnrisk.schema import LABEL
from txnrisk.sources.scratch import materialize, release

MAX_USERS_PER_ADDRESS = 10
_STEPS_PER_CHECKPOINT = 5


def address_links(
    silver: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Build edges (`node`, `other`) linking the users of a shared IP address to its minimum user ID.

    An address with more than `max_users` users is treated as a public gateway and excluded. One extra user
    is enough to detect this, so each task keeps at most `max_users + 1` rows per address.
    """
    ip_window = Window.partitionBy("ip_address")
    return (
        silver.filter(F.col("ip_address") != "")
        .select("ip_address", "user_id")
        .distinct()
        .withColumn("place", F.row_number().over(ip_window.orderBy("user_id")))
        .filter(F.col("place") <= max_users + 1)
        .withColumns(
            {
                "users": F.count("*").over(ip_window),
                "other": F.min("user_id").over(ip_window),
            }
        )
        .filter((F.col("users") <= max_users) & (F.col("place") > 1))
        .select(F.col("user_id").alias("node"), "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as `least`, distributing the edges of high-degree nodes across all tasks."""
    return with_group_aggregates(
        edges, "node", spread_by="other", least=(F.min, "other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected edges (`node`, `other`) with its `component`, the minimum reachable node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration roughly halves path lengths and never increases the edge count.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    oriented_edges = edges.select(
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("other"),
    )
    edges = materialize(oriented_edges.filter(node != neighbour).distinct(), "edges")
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter(neighbour > node)
            .select(
                neighbour.alias("node"), F.least(node, min_neighbour).alias("other")
            )
        )
        small_star = _with_min_neighbour(large_star).select(
            F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("other"),
        )
        previous_edges = edges
        edges = materialize(small_star.distinct(), "edges")
        release(previous_edges)
    return edges.selectExpr(
        "explode(array(node, other)) AS node", "other AS component"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges, or one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, outgoing)")
    violates_star = (F.max("outgoing") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def shared_ip_rings(
    silver: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Return users connected through shared IP addresses, with their ring's ID, size, payment count and fraud count."""
    members = connected_components(address_links(silver, max_users)).toDF(
        "user_id", "ring_id"
    )
    user_activity = silver.groupBy("user_id").agg(
        F.count("*").alias("payments"), F.count_if(F.col(LABEL) == 1).alias("frauds")
    )
    rings = (
        members.join(user_activity, "user_id")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_users"),
            F.sum("payments").alias("ring_txn_count"),
            F.sum("frauds").alias("ring_fraud_count"),
        )
    )
    return (
        find_hot_keys(members, "ring_id")
        .join(members, rings, spread_by="user_id")
        .select("user_id", *rings.columns)
    )


def risk_propagation(
    silver: DataFrame, num_iterations: int = 10, self_weight: float = 0.5
) -> DataFrame:
    """Return each user's and merchant's own fraud rate and its `risk` after propagation over the payment graph.

    Each iteration blends the entity's own fraud rate, weighted by `self_weight`, with the payment-weighted mean
    risk of its neighbours. Repeated payments form one weighted edge, and high-degree nodes are salted.
    """
    user_merchant_pairs = (
        silver.filter(F.col("merchant_id").isNotNull())
        .groupBy(
            F.concat(F.lit("u"), "user_id").alias("payer"),
            F.concat(F.lit("m"), "merchant_id").alias("payee"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count(LABEL).alias("labelled"),
            F.sum(LABEL).alias("frauds"),
        )
    )
    edges = materialize(user_merchant_pairs, "edges").selectExpr(
        "stack(2, payer, payee, payee, payer) AS (entity, neighbour)",
        "payments",
        "labelled",
        "frauds",
    )
    entities = materialize(
        edges.groupBy("entity").agg(
            F.count("*").alias("neighbours"),
            ratio_or_zero(F.sum("frauds"), F.sum("labelled")).alias("own_rate"),
        ),
        "entities",
    )
    hot_entities = find_hot_keys(entities, "entity", weight=F.col("neighbours"))
    fraud_rates = entities.select("entity", "own_rate")
    neighbour_risk = F.sum(F.col("payments") * F.col("risk")) / F.sum("payments")
    blended_risk = F.col("own_rate") * self_weight + F.col("nearby") * (1 - self_weight)
    risks = fraud_rates.withColumn("risk", F.col("own_rate"))
    for iteration in range(num_iterations):
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            risks = materialize(risks, "risks")
        risks = (
            hot_entities.join(
                edges, risks.select("entity", "risk"), spread_by="neighbour"
            )
            .groupBy(F.col("neighbour").alias("entity"))
            .agg(neighbour_risk.alias("nearby"))
            .join(fraud_rates, "entity")
            .select("entity", "own_rate", blended_risk.alias("risk"))
        )
    return risks.selectExpr(
        "if(startswith(entity, 'u'), 'user', 'merchant') AS entity_type",
        "substring(entity, 2) AS entity_id",
        "own_rate",
        "risk",
    )
