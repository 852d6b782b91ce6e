"""Cheapest repair of broken conversations, so that they read as an optional system turn and then user and assistant in turns.

Every turn is one letter: who speaks (system, user, assistant, other: by the role's first letter) and its first fault. A turn
is blank, a duplicate of an earlier one (same role and text), or truncated (its text ends without a sentence mark). A
conversation's signature is the word of its letters, and a repair is a list of edits:

    K keep 0, D delete 4 (forced for blank and duplicate turns), R change the role to user or assistant 3,
    I insert an empty user or assistant turn 3; a truncated turn that stays costs 3 more.

Signatures are read from the end into an automaton in which equal endings are one node. A node holds, for each state of the
role grammar, the cost to go and the edit that begins the cheapest ending (of equal ones, the least in ASCII), so each is
worked out once for all conversations that end alike: distinct signatures are sorted by their reversed letters across
the cluster, and a task keeps only the nodes of the one it is reading.

Null roles and texts count as one space. Turns are taken by number, nulls first, then by role and text. Conversations are
streamed through tasks in order: a task holds a letter and a number for each turn of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from deskflow.sources.tables import run_dir

SPEAKERS = "sua"
#: A letter's place in the alphabet is 4 * speaker + fault.
FAULTS = ("", "blank", "duplicate", "truncated")
ALPHABET = "abcdefghijklmnop"
WHITE_SPACE = " \t\n\x0b\f\r"
FIGURES = ["blank", "duplicate", "truncated", "illegal", "cost"]

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The state after a turn of the speaker that a state expects when it takes a user or assistant turn.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: Which states accept a turn of each speaker as it is, and the state after it.
KEPT = {"s": {START: AFTER_SYSTEM}, "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER}, "a": {AFTER_USER: AFTER_ASSISTANT}, "x": {}}

#: cost to go, edit and next state, for each state
Node = list[tuple[int, str, int]]
END: Node = [(0, "", START), (6, "I", AFTER_USER), (3, "I", AFTER_ASSISTANT), (0, "", AFTER_ASSISTANT)]


def add_turn(letter: int, rest: Node) -> Node:
    """The node of a turn before the rest of a conversation."""
    speaker, fault = (SPEAKERS + "x")[letter // 4], FAULTS[letter % 4]
    extra = 3 if fault == "truncated" else 0
    node = []
    for state in range(4):
        edits = [(4 + rest[state][0], "D", state)]
        if fault not in ("blank", "duplicate"):
            edits.append((3 + extra + rest[NEXT[state]][0], "R", NEXT[state]))
            if state in KEPT[speaker]:
                after = KEPT[speaker][state]
                edits.append((extra + rest[after][0], "K", after))
        node.append(min(edits))
    # An insertion leads to another state of the same node; two in a row before one turn never pay, except before the end.
    without = list(node)
    for state in (AFTER_USER, AFTER_ASSISTANT):
        node[state] = min(without[state], (3 + without[NEXT[state]][0], "I", NEXT[state]))
    for state in (START, AFTER_SYSTEM):
        node[state] = min(without[state], (3 + node[NEXT[state]][0], "I", NEXT[state]))
    return node


def edits(path: list[Node]) -> str:
    """The cheapest edits of the conversation whose endings are the nodes of `path`, shortest first."""
    out, state = [], START
    for node in reversed(path):
        while True:
            _, edit, state = node[state]
            out.append(edit)
            if edit != "I":
                break
    return "".join(out)


def plans(signatures: Iterable[str]) -> Iterator[tuple]:
    """Each signature with the numbers of its faults, its cost and its audit. In the order of reversed letters, no ending is worked out twice."""
    last, path = "", [END]
    for signature in signatures:
        ending = signature[::-1]
        shared = len(os.path.commonprefix([last, ending]))
        del path[shared + 1 :]
        for letter in ending[shared:]:
            path.append(add_turn(ALPHABET.index(letter), path[-1]))
        last = ending
        letters = [ALPHABET.index(letter) for letter in signature]
        speakers = "".join((SPEAKERS + "x")[letter // 4] for letter in letters)
        illegal = max(len(letters) - 1, 0) - sum(speakers.count(pair) for pair in ("su", "ua", "au"))
        faults = [sum(letter % 4 == fault for letter in letters) for fault in (1, 2, 3)]
        yield signature, *faults, illegal, path[-1][START][0], edits(path)


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """The plans of distinct signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plans(signature for batch in batches for signature in batch.column(0).to_pylist())
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], ["signature", *FIGURES, "audit"])

    ordered = signatures.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    return ordered.mapInArrow(run, "signature string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def turn_order_columns() -> list[Column]:
    """What orders a conversation's turns, nulls first: of a text, only its beginning and its hash."""
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 64).alias("head"), F.unhex(F.md5("text")).alias("print")]


def conversation_starts(ids: pa.Array) -> np.ndarray:
    """Where an id differs from the one before it; nulls are alike."""
    now, before = ids.slice(1), ids.slice(0, max(len(ids) - 1, 0))
    differs = pc.or_(pc.fill_null(pc.not_equal(now, before), False), pc.xor(pc.is_null(now), pc.is_null(before)))
    return np.flatnonzero(differs.to_numpy(zero_copy_only=False)) + 1


def sign(rows: pa.Table) -> pa.RecordBatch:
    """id, signature and missing turn numbers of whole conversations, from their turns in order."""
    ids, turn, letters = (rows[name].combine_chunks() for name in ("id", "turn", "letter"))
    first = np.append(0, conversation_starts(ids))
    known, turn = pc.is_valid(turn).to_numpy(zero_copy_only=False), pc.fill_null(turn, 0).to_numpy()
    steps = np.zeros(len(turn), np.int64)
    steps[1:] = np.where(known[:-1], np.maximum(np.diff(turn) - 1, 0), 0)
    steps[first] = 0
    offsets = np.append(first, len(turn)).astype(np.int64)
    word = (letters.to_numpy() + ord(ALPHABET[0])).astype(np.uint8)
    signatures = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(word)).cast(pa.string())
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), signatures, pa.array(np.add.reduceat(steps, first))], ["id", "signature", "gaps"])


def sign_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: id, signature, and gaps (numbers missing between its first and last turn). Texts are left out of the shuffle."""
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    speaker = F.instr(F.lit(SPEAKERS), F.substring("role", 1, 1))  # from 1; 0 if not found
    light = turns.select(
        "id", *turn_order_columns(),
        F.when((speaker == 0) | (F.col("role") == ""), 3).otherwise(speaker - 1).alias("speaker"),
        F.when(visible == "", 1).when(~F.substring(visible, -1, 1).isin(*".!?"), 3).otherwise(0).alias("fault"),
    )
    copies = Window.partitionBy("id", "role", "print").orderBy(F.col("turn").asc_nulls_first())
    copied = light.repartition("id").withColumn("copy", F.row_number().over(copies))
    fault = F.when((F.col("fault") != 1) & (F.col("copy") > 1), 2).otherwise(F.col("fault"))
    ordered = copied.sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "head", "print", "copy")
    letters = ordered.select("id", "turn", (F.col("speaker") * 4 + fault).cast("int").alias("letter"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # the last conversation so far, which the next batch may go on with
        for batch in batches:
            if not len(batch):
                continue
            rows, ids = pa.Table.from_batches([batch]), batch.column(0)
            before = held[-1]["id"].combine_chunks()[-1:] if held else ids[:1]
            starts = conversation_starts(pa.concat_arrays([before, ids])) - 1
            if len(starts):
                yield sign(pa.concat_tables([*held, rows.slice(0, starts[-1])]))
                held, rows = [], rows.slice(starts[-1])
            held.append(rows)
        if held:
            yield sign(pa.concat_tables(held))

    return letters.mapInArrow(run, T.StructType([turns.schema["id"], *T._parse_datatype_string("signature string, gaps long").fields]))


def digest_repairs(planned: DataFrame, turns: DataFrame) -> DataFrame:
    """The plans (id, audit and more) with repaired_sha256: the hash of each repaired conversation's `role:text` lines.

    A conversation's plan is sorted before its turns, and each text is hashed as it passes.
    """
    names = [c for c in planned.columns if c != "id"]
    heads = planned.select("id", F.struct(*names).alias("plan"))
    rows = heads.unionByName(turns.select("id", *turn_order_columns(), "text"), allowMissingColumns=True)
    order = [F.col("plan").isNull(), F.col("turn").asc_nulls_first(), "role", "head", "print"]
    rows = rows.repartition("id").sortWithinPartitions("id", *order).select("id", "plan", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for batch in batches:
            done = []
            for id, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if plan is not None:
                    done += [repair.result()] if repair else []
                    repair = Repair(id, plan)
                else:
                    repair.take(role, text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if repair:
            yield pa.RecordBatch.from_pylist([repair.result()], schema)

    fields = T.StructType([planned.schema["id"], *(planned.schema[n] for n in names), T.StructField("repaired_sha256", T.StringType())])
    schema = to_arrow_schema(fields)
    return rows.mapInArrow(run, fields)


class Repair:
    """One conversation on its way through a task: its edits are applied to the turns as they come."""

    def __init__(self, id, plan: dict):
        self.row, self.audit, self.at = {"id": id, **plan}, plan["audit"], 0
        self.hash, self.expected, self.empty = hashlib.sha256(), "user", True

    def write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False
        self.expected = "assistant" if role[:1] == "u" else "user"

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.write(self.expected, "")
            self.at += 1

    def take(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.write(role if edit == "K" else self.expected, text)

    def result(self) -> dict:
        self.insert()
        return {**self.row, "repaired_sha256": self.hash.hexdigest()}


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id: str = "conv_id") -> DataFrame:
    """Per conversation: gaps, blank, duplicate, truncated and illegal (neighbours out of turn), the cost and audit of its
    cheapest repair, and repaired_sha256.

    `turns` has the id, turn, role and text; `ids` may name further conversations, which then count as empty.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversations")
    turns = turns.select(
        F.col(id).alias("id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    sign_conversations(turns).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    if ids is not None:
        named = ids.select(F.col(id).alias("id"), F.lit("").alias("signature"), F.lit(0).cast("long").alias("gaps"))
        signed = signed.unionByName(named).groupBy("id").agg(F.max("signature").alias("signature"), F.max("gaps").alias("gaps"))
    planned = signed.join(plan_repairs(signed.select("signature").distinct()), "signature")
    return digest_repairs(planned.select("id", "gaps", *FIGURES, "audit"), turns).withColumnRenamed("id", id)
