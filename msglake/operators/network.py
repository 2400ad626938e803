"""The payment-channel network as its messages describe it: channels, fee policies and nodes.

Fields stand at fixed places in a message, some of them after a list of
features whose length the message gives. Numbers are unsigned and big-endian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.functions import messages as M
from msglake.functions import scans
from msglake.operators.dedup import arrival_key
from msglake.operators.messages import clean_messages

CHANNEL = ["chain", "channel"]


def _bytes(at: Column | int, n: int) -> Column:
    """``n`` bytes of the message from position ``at``, counted from 0."""
    return F.substring("msg", (F.lit(at) if isinstance(at, int) else at) + 1, F.lit(n))


def _number(at: Column | int, n: int) -> Column:
    return F.conv(F.hex(_bytes(at, n)), 16, 10).cast("long")


def _of_type(feed: DataFrame, code: str, least: int) -> DataFrame:
    """Clean messages of one type with at least ``least`` bytes, and their arrival order."""
    # Filters on what a generator returns stay above it. Without it they are pushed down
    # with the whole envelope decoding in them, and the generated code grows too large.
    told = clean_messages(feed).select(F.explode(F.array("msg")).alias("msg"), arrival_key().alias("arrival"))
    return told.where((M.type_code("msg") == code) & (F.length("msg") >= least))


def announced_channels(feed: DataFrame) -> DataFrame:
    """Each announced channel with its two nodes, from its earliest announcement."""
    rows = _of_type(feed, "0100", 260).withColumn("at", _number(258, 2) + 260)
    rows = rows.where(F.length("msg") >= F.col("at") + 106)
    at = F.col("at").cast("int")
    told = rows.select(_bytes(at, 32).alias("chain"), _bytes(at + 32, 8).alias("channel"),
                       _bytes(at + 40, 33).alias("node_1"), _bytes(at + 73, 33).alias("node_2"), "arrival")
    # Copies collapse first, so that few rows are left to choose from.
    told = told.groupBy(*CHANNEL, "node_1", "node_2").agg(F.min("arrival").alias("arrival"))
    first = told.groupBy(*CHANNEL).agg(F.min_by(F.struct("node_1", "node_2"), "arrival").alias("n"))
    return first.select(*CHANNEL, "n.node_1", "n.node_2")


def policy_updates(feed: DataFrame) -> DataFrame:
    """Fee policies by channel, direction and second; of several in one second, the first to arrive."""
    told = _of_type(feed, "0102", 130).select(
        _bytes(66, 32).alias("chain"), _bytes(98, 8).alias("channel"), _number(106, 4).alias("seconds"),
        _number(111, 1).alias("flags"), _number(122, 4).alias("fee_base"), _number(126, 4).alias("fee_rate"), "arrival")
    told = told.withColumn("direction", F.col("flags").bitwiseAND(1).cast("int"))
    return told.groupBy(*CHANNEL, "direction", "seconds").agg(
        *[F.min_by(c, "arrival").alias(c) for c in ("flags", "fee_base", "fee_rate")])


def latest_policies(feed: DataFrame) -> DataFrame:
    """The newest update of each channel and direction; among equally new ones, the first to arrive."""
    keys = [*CHANNEL, "direction"]
    newest = policy_updates(feed).groupBy(*keys).agg(
        F.max("seconds").alias("seconds"), *[F.max_by(c, "seconds").alias(c) for c in ("flags", "fee_base", "fee_rate")])
    return newest.select(*keys, F.timestamp_seconds("seconds").alias("updated_at"),
                         (F.col("flags").bitwiseAND(2) == 0).alias("enabled"), "fee_base", "fee_rate")


def channel_ends(feed: DataFrame) -> DataFrame:
    """Two rows per announced channel, one for each direction, with the nodes it leads from and to."""
    ends = announced_channels(feed).withColumn("direction", F.explode(F.array(F.lit(0), F.lit(1))))
    forward = F.col("direction") == 0
    return ends.select(*CHANNEL, "direction", F.when(forward, F.col("node_1")).otherwise(F.col("node_2")).alias("source"),
                       F.when(forward, F.col("node_2")).otherwise(F.col("node_1")).alias("target"))


def channel_graph(feed: DataFrame) -> DataFrame:
    """Both directions of each announced channel, with the latest fee policy or nulls."""
    return channel_ends(feed).join(latest_policies(feed), [*CHANNEL, "direction"], "left")


def announced_nodes(feed: DataFrame) -> DataFrame:
    """Each announced node's newest alias and colour; among equally new ones, the first to arrive."""
    rows = _of_type(feed, "0101", 68).withColumn("at", _number(66, 2) + 68)
    rows = rows.where(F.length("msg") >= F.col("at") + 72)
    at = F.col("at").cast("int")
    told = rows.select(_number(at, 4).alias("seconds"), _bytes(at + 4, 33).alias("node"),
                       _bytes(at + 37, 3).alias("color"), _bytes(at + 40, 32).alias("alias"), "arrival")
    told = told.groupBy("node", "seconds", "color", "alias").agg(F.min("arrival").alias("arrival"))
    newest = told.groupBy("node").agg(
        F.min_by(F.struct("seconds", "color", "alias"), F.struct(-F.col("seconds"), "arrival")).alias("n"))
    text = F.try_validate_utf8(F.col("n.alias").cast("string"))
    return newest.select("node", F.regexp_replace(text, r"\x00+\z", "").alias("alias"),
                         F.concat(F.lit("#"), F.lower(F.hex("n.color"))).alias("color"),
                         F.timestamp_seconds("n.seconds").alias("updated_at"))


def node_directory(feed: DataFrame) -> DataFrame:
    """Every node that announced itself or has a channel, with its number of channels and of peers."""
    channels = announced_channels(feed)
    # A channel from a node to itself counts once.
    ends = channels.select(F.col("node_1").alias("node"), F.col("node_2").alias("peer")).union(
        channels.where("node_1 <> node_2").select("node_2", "node_1"))
    pairs = ends.groupBy("node", "peer").agg(F.count(F.lit(1)).alias("n"))
    degrees = pairs.groupBy("node").agg(F.sum("n").alias("channels"),
                                        F.count_if(F.col("peer") != F.col("node")).alias("peers"))
    return announced_nodes(feed).join(degrees, "node", "full").select(
        "node", "alias", "color", "updated_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("channels", "peers")])


def policy_history(feed: DataFrame) -> DataFrame:
    """Every version of each announced channel's fees and availability, per direction.

    A version holds from its first update (``valid_from``) to that of the next
    (``valid_to``, null for the last); ``updates`` counts those that repeat it. Of
    several updates with the same second, only the first to arrive counts.
    """
    keys, policy = [*CHANNEL, "direction"], ["enabled", "fee_base", "fee_rate"]
    told = policy_updates(feed).select(*keys, "seconds", (F.col("flags").bitwiseAND(2) == 0).alias("enabled"),
                                       "fee_base", "fee_rate").withColumn("policy", F.struct(*policy))
    # Updates are compared in blocks of time, so that a busy channel is not one task.
    told = scans.last_before(told, keys, "seconds", "policy", "before")
    told = told.withColumn("changed", (~F.col("policy").eqNullSafe(F.col("before"))).cast("int"))
    told = scans.running_sum(told, keys, "seconds", "changed", "version")
    versions = told.groupBy(*keys, "version").agg(
        F.min("seconds").alias("seconds"), F.min_by("policy", "seconds").alias("policy"), F.count(F.lit(1)).alias("updates"))
    versions = scans.last_before(versions.withColumn("back", -F.col("seconds")), keys, "back", "seconds", "until")
    return versions.join(channel_ends(feed), keys).select(
        *keys, F.timestamp_seconds("seconds").alias("valid_from"), F.timestamp_seconds("until").alias("valid_to"),
        "source", "target", "policy.*", "updates")


def policies_at(history: DataFrame, moment: str) -> DataFrame:
    """The versions of ``policy_history`` that held at ``moment`` (UTC): the network as it was then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _when_decoded(fields: dict[str, Column]) -> dict[str, Column]:
    return {name: F.when(F.col("decoded"), value) for name, value in fields.items()}


def message_fields(rows: DataFrame) -> DataFrame:
    """Add ``msg_type``, ``decoded`` and the fields of each message in ``msg``; those its type lacks are null.

    ``decoded`` is false for messages of no known type and for those too short
    for the fields of theirs.
    """
    size, kind = F.length("msg"), F.col("msg_type")
    channel, node, update = (kind == name for name in ("channel_announcement", "node_announcement", "channel_update"))
    rows = rows.withColumn("msg_type", M.message_type("msg"))
    # Where the fields behind the list of features start; for updates, where their fixed fields do.
    rows = rows.withColumn("_at", F.when(channel & (size >= 260), _number(258, 2) + 260)
                           .when(node & (size >= 68), _number(66, 2) + 68).when(update, F.lit(66)).cast("int"))
    needed = F.when(channel, 106).when(node, 72).otherwise(64)
    rows = rows.withColumn("decoded", F.coalesce(size >= F.col("_at") + needed, F.lit(False)))
    at, flags = F.col("_at"), _number(111, 1)
    seconds = F.when(node, _number(at, 4)).when(update, _number(106, 4))
    alias = F.regexp_replace(F.try_validate_utf8(_bytes(at + 40, 32).cast("string")), r"\x00+\z", "")
    return rows.withColumns(_when_decoded({
        "chain": F.when(~node, _bytes(at, 32)), "channel": F.when(~node, _bytes(at + 32, 8)),
        "node_1": F.when(channel, _bytes(at + 40, 33)), "node_2": F.when(channel, _bytes(at + 73, 33)),
        "direction": F.when(update, flags.bitwiseAND(1).cast("int")), "enabled": F.when(update, flags.bitwiseAND(2) == 0),
        "fee_base": F.when(update, _number(122, 4)), "fee_rate": F.when(update, _number(126, 4)),
        "node": F.when(node, _bytes(at + 4, 33)), "alias": F.when(node, alias),
        "color": F.when(node, F.concat(F.lit("#"), F.lower(F.hex(_bytes(at + 37, 3))))),
        "sent_at": F.timestamp_seconds(seconds)})).drop("_at")
