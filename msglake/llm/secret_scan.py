"""Secrets in texts, found through a trigram index.

From each rule's pattern follows a Boolean query: which three-letter strings a
text must hold for the pattern to match at all. An inverted index lists the
texts that hold each of these trigrams. Intersecting the lists leaves few
candidates, on which the patterns run. Rules whose pattern demands no trigram
run on every text.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import documents


class Rule(NamedTuple):
    """A kind of secret: its pattern, the group that holds the secret, and that group's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Spans are listed in this order where they start at the same place.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
COUNTED = ("assign", "access", "hex")
_MOST = 64  # alternative strings followed at once; beyond that a run of letters ends early


def _exact(node) -> set[str] | None:
    """All strings that a part of a parsed pattern matches, in lower case; None if they are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(c).lower() for _, c in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        branches = [_sequence(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    strings = {""}
    for node in nodes:
        more = _exact(node)
        if more is None or len(strings) * len(more) > _MOST:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that every match of ``pattern`` holds, in lower case.

    A list of conditions that must all be met. Each is a list of alternatives,
    of which one must be held in full. An empty list demands nothing.
    """
    conditions, run = [], {""}

    def close() -> None:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        options = {o for o in options if not any(other < o for other in options)}
        if frozenset() not in options:
            conditions.append(sorted(options, key=sorted))
        run.clear()
        run.add("")

    for node in _parser.parse(pattern):
        strings = _exact(node)
        if strings is None or len(run) * len(strings) > _MOST:
            close()
        if strings is not None:
            joined = {a + b for a in run for b in strings}
            run.clear()
            run.update(joined)
    close()
    return conditions


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``trigram`` and the ``key`` of every text that holds it, in either case. ``texts`` has key and text."""
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return (texts.select("key", F.lower("text").alias("low"))
            .select("key", F.explode(held).alias("trigram")))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """Texts that may match: ``key`` and the kinds of the ``rules`` whose trigram query they meet."""
    wanted = [(rule.kind, c, o, trigram, 1 << bit, (1 << len(option)) - 1)
              for rule in rules for c, condition in enumerate(trigram_query(rule.pattern))
              for o, option in enumerate(condition) for bit, trigram in enumerate(sorted(option))]
    needs = index.sparkSession.createDataFrame(
        wanted, "kind string, condition int, option int, trigram string, bit long, every long")
    conditions = {rule.kind: len(trigram_query(rule.pattern)) for rule in rules}
    met = (index.join(F.broadcast(needs), "trigram")
           .groupBy("key", "kind", "condition", "option", "every").agg(F.bit_or("bit").alias("bits"))
           .where("bits = every")
           .groupBy("key", "kind").agg(F.count_distinct("condition").alias("met")))
    enough = F.create_map(*[F.lit(x) for pair in conditions.items() for x in pair])[F.col("kind")]
    return met.where(F.col("met") == enough).groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule) -> Column:
    """All matches of a rule in a text: start, the rule's rank, end and kind; leftmost first, not overlapping.

    Positions count characters. They add up the lengths of the matches and of
    what lies between them.
    """
    pattern, rank = F.lit(rule.pattern), F.lit(RULES.index(rule))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(part["secret"]) >= rule.least, F.concat(done["found"], found))
                        .otherwise(done["found"]).alias("found"))

    all_found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(rule.pattern), all_found).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every secret in ``docs`` (doc_id, text): one row per document, with ``spans`` in order of their start.

    Null text counts as empty. Repeated rows each get a row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text").alias("hash")))
    indexed = [rule for rule in RULES if trigram_query(rule.pattern)]
    trigrams = sorted({t for rule in indexed for condition in trigram_query(rule.pattern) for o in condition for t in o})
    maybe = candidates(postings(texts, trigrams), indexed)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    verified = (texts.join(maybe, "key").dropDuplicates(["key"])
                .select("key", F.concat(*[F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule))
                                          .otherwise(none) for rule in indexed]).alias("more")))
    scanned = texts.select("doc_id", "key", F.concat(
        none, *[spans(F.col("text"), rule) for rule in RULES if rule not in indexed]).alias("own"))
    return scanned.join(verified, "key", "left").select(
        "doc_id", F.array_sort(F.concat("own", F.coalesce("more", none))).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document.

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, the digest of
    these three kinds' spans; and spans, all of them: kind:start:end, joined by
    commas.
    """
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED],
        F.sha2(listed(of(*COUNTED)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
