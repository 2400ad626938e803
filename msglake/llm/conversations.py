"""Repair of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user turn
and an assistant turn. A turn may be kept (free), given the other role (3) or
deleted (4); an empty turn may be inserted anywhere (3); a cut-off turn that stays
costs 3 more; blank and repeated turns must go.

The cheapest repair is a dynamic program over four states: nothing yet, or the
role of the last turn. Costs to go are kept only at checkpoints, about the square
root of a conversation's length apart. Each stretch between two checkpoints is
first reduced to its cost from every state to every other, the stretches' costs
are added up backwards to give the checkpoints, and then each stretch is gone
through again, forwards, to write down its edits. So the stretches of one very
long conversation are worked on side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglake.functions.ordering import with_position
from msglake.session import run_folder

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# States: nothing yet, after a system, a user, an assistant turn. Where a turn of each role leads from them.
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role of a turn that is inserted or given a new role in each state
_CLOSING = {0: "", 1: "II", 2: "I", 3: ""}  # edits that end a conversation
_NAMES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60

# A turn's code: the place of its role in the first list times three, plus that of its state in the second.
_ROLES, _SOUND, _CUT, _GONE = "sua?", 0, 1, 2
_LEGAL_PAIRS = {"su", "ua", "au"}
_LONGS = T.ArrayType(T.LongType())
_SHORTEST = 64  # turns between checkpoints at least


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The least costs of going through ``first`` and then ``second``."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(axis=1), _NEVER)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Costs between states of one turn of each code, insertions before it included; and of ending in each state."""
    insert = np.full((4, 4), _NEVER)
    np.fill_diagonal(insert, 0)
    for state, role in _WANTED.items():
        insert[state, _AFTER[role][state]] = INSERT
    for _ in range(2):
        insert = _then(insert, insert)
    turns = []
    for code in range(12):
        role, fault = _ROLES[code // 3], code % 3
        costs = np.full((4, 4), _NEVER)
        np.fill_diagonal(costs, DELETE)
        if fault != _GONE:
            more = CUT_OFF if fault == _CUT else 0
            for state, wanted in _WANTED.items():
                costs[state, _AFTER[wanted][state]] = min(REROLE + more, costs[state, _AFTER[wanted][state]])
            for state, after in _AFTER.get(role, {}).items():
                costs[state, after] = more
        turns.append(_then(insert, costs))
    end = np.array([[0], [_NEVER], [_NEVER], [0]])
    return np.array(turns), _then(insert, end)[:, 0]


_TURN, _END = _tables()


def stretch_costs(codes: bytes) -> np.ndarray:
    """The least cost of a stretch of turns from each state to each other."""
    costs = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for code in codes:
        costs = _then(costs, _TURN[code])
    return costs


def stretch_edits(codes: bytes, after: np.ndarray) -> tuple[list[str], list[int]]:
    """From each state: the ASCII-least of the cheapest edits of a stretch, and the state it leads to.

    ``after`` holds the costs to go behind the stretch.
    """
    togo = [after.tolist()]
    for code in reversed(codes):
        togo.append((_TURN[code] + togo[-1]).min(axis=1).tolist())
    togo.reverse()
    edits, ends = [], []
    for state in range(4):
        out, i = [], 0
        while i < len(codes):
            left, role, fault = togo[i][state], _ROLES[codes[i] // 3], codes[i] % 3
            wanted, more = _AFTER[_WANTED[state]][state], CUT_OFF if fault == _CUT else 0
            if left == DELETE + togo[i + 1][state]:
                out.append("D")
            elif left == INSERT + togo[i][wanted]:
                out.append("I")
                state = wanted
                continue
            elif state in _AFTER.get(role, {}) and left == more + togo[i + 1][_AFTER[role][state]]:
                out.append("K")
                state = _AFTER[role][state]
            else:
                out.append("R")
                state = wanted
            i += 1
        edits.append("".join(out))
        ends.append(state)
    return edits, ends


@F.pandas_udf(_LONGS)
def _costs(codes: pd.Series) -> pd.Series:
    return codes.map(lambda c: stretch_costs(c).ravel())


@F.pandas_udf(T.ArrayType(_LONGS))
def _checkpoints(costs: pd.Series) -> pd.Series:
    """The costs to go behind each stretch of a conversation, from the stretches' costs in order."""

    def behind(stretches) -> list[list[int]]:
        togo = [_END]
        for stretch in stretches[:0:-1]:
            togo.append(np.minimum((stretch.reshape(4, 4) + togo[-1]).min(axis=1), _NEVER))
        return [t.tolist() for t in reversed(togo)]

    return costs.map(behind)


@F.pandas_udf(T.StructType().add("edits", T.ArrayType(T.StringType())).add("ends", _LONGS))
def _edits(codes: pd.Series, after: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([stretch_edits(c, a) for c, a in zip(codes, after)], columns=["edits", "ends"])


@F.pandas_udf(_LONGS)
def _entries(ends: pd.Series) -> pd.Series:
    """The state before each stretch, and after the last, of a conversation that starts in state 0."""

    def walk(stretches) -> list[int]:
        states = [0]
        for stretch in stretches:
            states.append(int(stretch[states[-1]]))
        return states

    return ends.map(walk)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns behind their stretch's edits in, repaired turns out."""
    edits, at, state = "", 0, 0
    for batch in batches:
        conv, stretch, rank, kind, role, text = (column.to_pylist() for column in batch.columns)
        out: list[tuple] = []

        def emit(i: int, role: str, text: str) -> None:
            out.append((conv[i], stretch[i], at, role, text))

        for i in range(len(rank)):
            if kind[i] == 0:  # the edits of the turns that follow
                edits, at, state = text[i], 0, int(role[i])
                continue
            while at < len(edits):
                edit, wanted = edits[at], _WANTED[state]
                if edit == "I":
                    emit(i, _NAMES[wanted], "")
                elif kind[i] == 2:  # behind the last turn only insertions remain
                    raise ValueError("edits and turns of a conversation do not match")
                elif edit == "K":
                    emit(i, role[i], text[i])
                    wanted = role[i][0]
                elif edit == "R":
                    emit(i, _NAMES[wanted], text[i])
                at += 1
                if edit != "D":
                    state = _AFTER[wanted][state]
                if edit != "I":
                    break
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)],
                                             ["conv", "stretch", "place", "role", "text"])


def repair_conversations(turns: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text).

    Returns two tables. The report has one row per conversation: conv_id; gaps
    (turn numbers missing between the first and the last); blank, duplicate and
    truncated (turns by their first fault: no text but white space, role and
    text seen earlier, last sign not a full stop, exclamation or question mark);
    illegal (neighbours whose roles may not follow each other); cost and audit:
    one letter per edit in order (Keep, Rerole, Delete, Insert), of the cheapest
    repairs the ASCII-least. The second table has the repaired turns: conv_id,
    stretch and place (their order), role and text.

    Turns stand in order of their number, null first; those with the same number
    in order of role and text. A null role or text counts as one space. An empty
    table gives two empty ones. Intermediate tables are written to ``folder``.
    """
    spark, folder = turns.sparkSession, folder or run_folder(turns.sparkSession, "conversations")
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    with_position(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")]).select(
        # A struct, so that a null conv_id joins with itself.
        F.struct("conv_id").alias("conv"), "position", "turn", "role", "text",
        F.sha2("text", 256).alias("digest")).write.parquet(f"{folder}/turns")
    rows = spark.read.parquet(f"{folder}/turns")

    size = rows.groupBy("conv").agg(
        F.min("position").alias("first"), F.count("*").alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    earliest = rows.groupBy("conv", "role", "digest").agg(F.min("position").alias("earliest"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("position") > F.col("earliest"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    state = F.when(F.col("fault") == "truncated", _CUT).when(F.col("fault").isNotNull(), _GONE).otherwise(_SOUND)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rank, apart = F.col("position") - F.col("first"), F.greatest(F.ceil(F.sqrt("turns")), F.lit(_SHORTEST))
    coded = (rows.drop("turn").join(earliest, ["conv", "role", "digest"]).join(size.drop("gaps"), "conv")
             .withColumn("fault", fault)
             .select("conv", F.floor(rank / apart).alias("stretch"), "position", "fault", (role * 3 + state).alias("code")))
    order = F.array_sort(F.collect_list(F.struct("position", "code")))
    count = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    (coded.groupBy("conv", "stretch").agg(order.alias("codes"), *count.values())
     .withColumn("codes", F.unhex(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c["code"]), 2, "0")), "")))
     .withColumn("costs", _costs("codes")).write.parquet(f"{folder}/stretches"))
    stretches = spark.read.parquet(f"{folder}/stretches")

    def in_order(*columns: str) -> list:
        """For each conversation, each column's values in order of the stretches."""
        all_of = F.array_sort(F.collect_list(F.struct("stretch", *columns)))
        return [all_of.getField(c).alias(c) for c in columns]

    togo = (stretches.groupBy("conv").agg(*in_order("costs")).select("conv", F.posexplode(_checkpoints("costs")))
            .select("conv", F.col("pos").cast("long").alias("stretch"), F.col("col").alias("after")))
    (stretches.drop("costs").join(togo, ["conv", "stretch"]).withColumn("found", _edits("codes", "after"))
     .select("*", "found.*").drop("found", "after").write.parquet(f"{folder}/edits"))
    edits = spark.read.parquet(f"{folder}/edits")
    states = edits.groupBy("conv").agg(*in_order("ends")).select("conv", _entries("ends").alias("states"))
    chosen = edits.join(states, "conv")
    here, final = F.get("states", F.col("stretch").cast("int")), F.element_at("states", -1)
    closing = F.create_map(*[F.lit(x) for pair in _CLOSING.items() for x in pair])[final]
    is_last = F.col("stretch") == F.size("states") - 2
    chosen = chosen.select("conv", "stretch", "codes", "blank", "duplicate", "truncated", here.alias("state"),
                           F.concat(F.get("edits", here), F.when(is_last, closing).otherwise("")).alias("edits"))
    chosen.write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")

    report = (chosen.groupBy("conv").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")], *in_order("codes", "edits"))
        .withColumn("counted", _count_illegal_and_cost("codes", "edits")).join(size.select("conv", "gaps"), "conv")
        .select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "counted.illegal", "counted.cost",
                F.array_join("edits", "").alias("audit")))

    placed = rows.join(size.select("conv", "first", "turns"), "conv").select(
        "conv", F.floor(rank / apart).alias("stretch"), "position", F.lit(1).alias("kind"), "role", "text")
    plans = chosen.select("conv", "stretch", F.lit(0).cast("long").alias("position"), F.lit(0).alias("kind"),
                          F.col("state").cast("string").alias("role"), F.col("edits").alias("text"))
    ends = chosen.select("conv", "stretch", F.lit((1 << 63) - 1).alias("position"), F.lit(2).alias("kind"),
                         F.lit("").alias("role"), F.lit("").alias("text"))
    repaired = (placed.unionByName(plans).unionByName(ends).repartition("conv", "stretch")
                .sortWithinPartitions("conv", "stretch", "position")
                .mapInArrow(_apply_edits, f"conv {dict(rows.dtypes)['conv']}, stretch long, place long, role string, text string"))
    return report, repaired.select("conv.conv_id", "stretch", "place", "role", "text")


@F.pandas_udf(T.StructType().add("illegal", "long").add("cost", "long"))
def _count_illegal_and_cost(codes: pd.Series, edits: pd.Series) -> pd.DataFrame:
    """Neighbours that may not follow each other, and what the edits cost, over all stretches of a conversation."""

    def count(codes, edits) -> tuple[int, int]:
        illegal, cost, before = 0, 0, ""
        for stretch, letters in zip(codes, edits):
            roles = before + "".join(_ROLES[code // 3] for code in stretch)
            illegal += sum(roles[i:i + 2] not in _LEGAL_PAIRS for i in range(len(roles) - 1))
            before = roles[-1:]
            turns = iter(stretch)
            for letter in letters:
                fault = next(turns) % 3 if letter != "I" else _SOUND
                cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
                cost += CUT_OFF if fault == _CUT and letter != "D" else 0
        return illegal, cost

    return pd.DataFrame([count(c, e) for c, e in zip(codes, edits)], columns=["illegal", "cost"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of each conversation's ``role:text`` lines: conv_id, repaired_sha256.

    A digest needs all its text in order, so a conversation passes through one
    task, turn by turn and without being held there.
    """
    kind = dict(repaired.dtypes)["conv_id"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield result(done)
        if running is not None:
            yield result([(current, running.hexdigest())])

    def result(rows: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(digests)], ["conv_id", "repaired_sha256"])

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "place")
    return (rows.select(F.col("conv_id").cast("string"), "role", "text")
            .mapInArrow(digest, "conv_id string, repaired_sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind)))
