"""Graph algorithms: account ring detection and risk propagation between users and merchants.

Both are iterative. Every iteration is materialized to shared storage, so query plans stay short and losing an
executor costs at most one iteration.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_RISK
from tillwatch.functions.measures import count_measure, min_measure, sum_measure
from tillwatch.functions.values import clamp, fill_null
from tillwatch.operators.components import find_connected_components
from tillwatch.operators.skew import repeated_lookup, with_group_aggregates
from tillwatch.sources.scratch import materialize, materialize_with_metrics

# Values that producers send when the IP address is unknown.
PLACEHOLDER_ADDRESSES = ("", "0.0.0.0")

_MAX_ITERATIONS = 200


def find_shared_ip_rings(events: DataFrame) -> DataFrame:
    """Assign each user to a ring: the accounts connected directly or transitively by shared IP addresses."""
    address = F.when(
        ~F.col("ip_address").isin(*PLACEHOLDER_ADDRESSES), F.col("ip_address")
    )
    user_ips = materialize(
        events.filter(F.isnotnull("user_id"))
        .select("user_id", address.alias("address"))
        .distinct()
    )
    # Linking each user of an address to its lowest user ID connects them all without generating every pair.
    user_ip_stats = with_group_aggregates(
        user_ips.filter(F.isnotnull("address")),
        ["address"],
        user_ips.columns,
        hub=min_measure("user_id"),
        users=count_measure(),
    )
    edges = materialize(
        user_ip_stats.filter(F.col("users") > 1).select("user_id", "hub")
    )

    is_hub = F.col("user_id") == F.col("hub")
    components = find_connected_components(
        edges.filter(~is_hub).toDF("node", "hub")
    ).toDF("user_id", "hub")
    members = materialize(
        user_ips.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(edges.filter(is_hub).groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("hub", "user_id").alias("ring_id"),
            fill_null("count", 0).alias("addresses"),
        )
    )
    rings = with_group_aggregates(
        members,
        ["ring_id"],
        ["user_id"],
        ring_size=count_measure(),
        shared_addresses=sum_measure("addresses"),
    )
    return rings.select("user_id", "ring_id", "ring_size", "shared_addresses")


def propagate_risk(
    transactions: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    damping: float = 0.5,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Blend each stored risk score with the weighted mean score of its neighbors, which contributes a share of ``damping``.

    User scores are derived from merchant scores, so only the latter are iterated: each iteration averages them per
    user, then averages those means per merchant. The iteration's eigenvalues lie between 0 and 1, which determines
    the optimal step size and momentum in advance (Polyak, 1964) and halves the number of iterations.
    """
    edge_keys = ["user_id", "merchant_id"]
    edges = materialize(
        transactions.groupBy(*edge_keys).agg(F.count("*").alias("weight"))
    )
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    base_risk, risk, partner_risk, residual = map(
        F.col, ("base_risk", "risk", "partner_risk", "gap")
    )

    def get_base_risks(key: str, profiles: DataFrame) -> tuple[DataFrame, dict]:
        stored_risk = F.when(
            F.col("risk_score").between(0, 1), F.col("risk_score")
        ).otherwise(DEFAULT_RISK)
        active = (
            edges.select(key)
            .distinct()
            .join(profiles, key, "left")
            .select(key, stored_risk.alias("base_risk"))
        )
        return materialize_with_metrics(
            active,
            low=fill_null(F.min(base_risk), 0.0),
            high=fill_null(F.max(base_risk), 1.0),
        )

    user_base_risks, user_range = get_base_risks("user_id", users)
    merchant_base_risks, merchant_range = get_base_risks("merchant_id", merchants)
    with (
        repeated_lookup(edges, ["user_id"], edge_keys) as join_edges_on_user,
        repeated_lookup(edges, ["merchant_id"], edge_keys) as join_edges_on_merchant,
    ):

        def average_by_user(scores: DataFrame, score: Column) -> DataFrame:
            return _compute_partner_risk(
                join_edges_on_merchant(scores.select("merchant_id", score)),
                "user_id",
                score,
            )

        def average_by_merchant(scores: DataFrame, score: Column) -> DataFrame:
            return _compute_partner_risk(
                join_edges_on_user(scores.select("user_id", score)),
                "merchant_id",
                score,
            )

        # The constant term of a merchant's risk comes from stored scores: its own and those of its users.
        constant_term = (1 - damping) * (base_risk + damping * partner_risk)
        initial_cols = {
            "anchor": constant_term,
            "risk": constant_term / (1 - damping**2),
            "step": F.lit(0.0),
        }
        initial_state = merchant_base_risks.join(
            average_by_merchant(user_base_risks, base_risk), "merchant_id"
        ).withColumns(initial_cols)
        state = materialize(initial_state.drop("partner_risk"))
        for _ in range(_MAX_ITERATIONS):
            state, metrics = materialize_with_metrics(
                state.join(
                    average_by_merchant(average_by_user(state, risk), partner_risk),
                    "merchant_id",
                )
                .withColumn("gap", F.col("anchor") + damping**2 * partner_risk - risk)
                .withColumn(
                    "step",
                    relaxation**2 * residual + (relaxation - 1) ** 2 * F.col("step"),
                )
                .withColumn("risk", risk + F.col("step"))
                .drop("partner_risk"),
                unsettled=F.count_if(F.abs(residual) > tolerance),
            )
            if not metrics["unsettled"]:
                break
        else:
            raise ArithmeticError(
                f"risk did not settle to {tolerance} in {_MAX_ITERATIONS} sweeps"
            )
        user_state = materialize(
            user_base_risks.join(average_by_user(state, risk), "user_id")
        )

    user_risks = _select_entity_risks(
        user_state, "user", (1 - damping) * base_risk + damping * partner_risk
    )
    # Momentum may overshoot the range of the stored scores by up to the tolerance.
    bounds = [*user_range.values(), *merchant_range.values()]
    scores = user_risks.unionByName(_select_entity_risks(state, "merchant", risk))
    return scores.withColumn("risk", clamp(risk, min(bounds), max(bounds)))


def _compute_partner_risk(edges: DataFrame, key: str, score: Column) -> DataFrame:
    return edges.groupBy(key).agg(
        (F.sum(score * F.col("weight")) / F.sum("weight")).alias("partner_risk")
    )


def _select_entity_risks(df: DataFrame, entity: str, risk: Column) -> DataFrame:
    entity_cols = F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias(
        "entity_id"
    )
    return df.select(*entity_cols, "base_risk", risk.alias("risk"))
