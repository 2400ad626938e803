"""Cheapest payment routes towards one node of each network.

The search starts at the payee and goes backwards along the channels. A node's offer
is the least amount it must receive to bring the payment to the payee, with the
channels it then uses. In each step only nodes whose offer improved pass it on to
their neighbours, so the steps number as many as the longest cheapest route has
channels, and each moves only what changed. Offers are written out after every step,
which keeps plans short and lets a lost executor read them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.sinks.tables import write_table

NODE = ["chain", "node"]
_MILLION = 1_000_000


def best_connected(channels: DataFrame) -> DataFrame:
    """Per chain, the ``payee``: the node at an end of the most channels; among equals, the least by bytes."""
    ends = channels.select("chain", F.explode(F.array_distinct(F.array("node_1", "node_2"))).alias("node"))
    degrees = ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n"))
    return degrees.groupBy("chain").agg(F.min_by("node", F.struct(-F.col("n"), "node")).alias("payee"))


def _best(offers: DataFrame) -> DataFrame:
    """The least amount per node; among equals, the route with the fewest channels."""
    return offers.groupBy(*NODE).agg(F.min_by(F.struct("amount", "route"), F.struct("amount", F.size("route"))).alias("o")).select(
        *NODE, "o.amount", "o.route")


def _forwarding_amount() -> Column:
    """What a node must receive to send ``amount`` on; null beyond a long, which no payment can reach."""
    # The share is taken of whole millions and of the rest, so that only results beyond a long overflow.
    whole = F.try_multiply(F.expr(f"amount div {_MILLION}"), F.col("fee_rate"))
    rest = F.expr(f"(amount % {_MILLION}) * fee_rate div {_MILLION}")
    return F.try_add(F.try_add(F.col("amount"), F.col("fee_base")), F.try_add(whole, rest))


def cheapest_routes(edges: DataFrame, payees: DataFrame, amount: int, folder: str) -> DataFrame:
    """One row per node that can pay its chain's payee: chain, node, payee, sent, route.

    ``edges`` has chain, channel, source, target, fee_base and fee_rate, and is read
    in every step. A forwarding node charges its channel's fee; the paying node charges
    none on its own first channel. ``folder`` takes the offers of each step.
    """
    start = payees.select("chain", F.col("payee").alias("node"), F.lit(amount).cast("long").alias("amount"),
                          F.array().cast("array<binary>").alias("route"))
    offers = changed = write_table(start, folder, "offers_0")
    onward = edges.select("chain", "channel", "source", F.col("target").alias("node"), "fee_base", "fee_rate")
    step = 0
    while not changed.isEmpty():
        step += 1
        passed = onward.join(changed.select(*NODE, "amount", "route"), NODE).select(
            "chain", F.col("source").alias("node"), _forwarding_amount().alias("amount"),
            F.concat(F.array("channel"), "route").alias("route")).where("amount is not null")
        known = offers.select(*NODE, F.col("amount").alias("_amount"), F.col("route").alias("_route"))
        joined = known.join(_best(passed), NODE, "full")
        cheaper = (F.col("amount") < F.col("_amount")) | (
            (F.col("amount") == F.col("_amount")) & (F.size("route") < F.size("_route")))
        better = F.col("amount").isNotNull() & (F.col("_amount").isNull() | cheaper)
        offers = write_table(joined.select(
            *NODE, F.when(better, F.col("amount")).otherwise(F.col("_amount")).alias("amount"),
            F.when(better, F.col("route")).otherwise(F.col("_route")).alias("route"), better.alias("better")), folder, f"offers_{step}")
        changed = offers.where("better")
    first = onward.join(offers.select(*NODE, "amount", "route"), NODE).select(
        "chain", F.col("source").alias("node"), "amount", F.concat(F.array("channel"), "route").alias("route"))
    return _best(first).join(payees, "chain").where("node <> payee").select(
        *NODE, "payee", F.col("amount").alias("sent"), "route")
