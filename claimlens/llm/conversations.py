"""Repairs the turns of conversations so that user and assistant alternate, with an audit of edits.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns
in pairs. Each row is kept (K), given the other role (R) or deleted (D), and empty turns may be
inserted (I). Dynamic programming over the rows finds the cheapest edits; of equally cheap ones
the audit that comes first in ASCII order wins.

Audits grow by one letter at a time and share their beginnings as linked nodes. Each node knows
its ancestors at distances of powers of two and a hash of its whole text, so that two audits are
compared by a binary search for the first letter in which they differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import sent_if_small, written

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
WHITE = " \t\n\x0b\f\r"
# Rows of a conversation that are planned at a time; the plans of longer ones are joined.
BLOCK = 1000


class Audits:
    """Texts that grow at the end and share their beginnings; node 0 is the empty text."""

    _MODULUS = (1 << 61) - 1

    def __init__(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def extend(self, node: int, letter: str) -> int:
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % self._MODULUS)
        self.up.append(up)
        return len(self.up) - 1

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(out))

    def less(self, a: int, b: int) -> bool:
        """Whether the text of ``a`` comes before that of ``b``."""
        shorter = self.depth[a] < self.depth[b]
        low = min(self.depth[a], self.depth[b])
        a, b = self._ancestor(a, low), self._ancestor(b, low)
        if self.hash[a] != self.hash[b]:
            for k in reversed(range(len(self.up[a]))):
                if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                    a, b = self.up[a][k], self.up[b][k]
            differ, a, b = (a, b), self.up[a][0], self.up[b][0]
        else:
            differ = None
        while a != b:  # equal hashes may hide an earlier difference
            if self.letter[a] != self.letter[b]:
                differ = a, b
            a, b = self.up[a][0], self.up[b][0]
        return self.letter[differ[0]] < self.letter[differ[1]] if differ else shorter

    def _ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node


def cheapest_edits(rows: list[tuple[str, bool, bool]], start: int = EMPTY) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits of ``rows`` for each state that they can end in.

    A row is its role's initial, whether it must be deleted, and whether its text is truncated.
    """
    audits = Audits()
    best: dict[int, tuple[int, int]] = {start: (0, 0)}

    def offer(into: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> None:
        known = into.get(state)
        if known is None or cost <= known[0]:
            new = audits.extend(node, letter)
            if known is None or cost < known[0] or audits.less(new, known[1]):
                into[state] = cost, new

    def insert() -> None:
        for _ in range(2):  # more than two empty turns in a row never help
            for state, (cost, node) in list(best.items()):
                offer(best, _NEXT[state], cost + INSERT_COST, node, INSERT)

    for initial, must_go, truncated in rows:
        insert()
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE_COST, node, DELETE)
            if not must_go:
                cost += TRUNCATED_COST * truncated
                if (initial, state) in _KEPT:
                    offer(after, _KEPT[initial, state], cost, node, KEEP)
                offer(after, _NEXT[state], cost + REROLE_COST, node, REROLE)
        best = after
    insert()
    return {state: (cost, audits.text(node)) for state, (cost, node) in best.items()}


def _order(text: Column) -> list[Column]:
    """Order of a conversation's rows; rows of one turn by role and then by their text's hash."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.md5(text.cast("binary"))]


def _rows(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)


def _faults(rows: DataFrame) -> DataFrame:
    """Equal rows as one with their number, and what is wrong with the first of them."""
    stripped = F.btrim("text", F.lit(WHITE))
    rows = rows.select(
        "conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"), (stripped == "").alias("blank"),
        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    rows = written(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), "conversation-rows")
    repeated = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"), F.count("*").alias("turns"))
    repeated = sent_if_small(written(repeated.where("turns > 1").select("conv_id", "role", "digest", "first.turn"), "repeated-turns").withColumnRenamed("turn", "first_turn").withColumn("again", F.lit(True)))
    seen = F.col("again").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_turn"))
    return rows.join(repeated, ["conv_id", "role", "digest"], "left").withColumn("seen", seen)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of a conversation's rows, which come in order."""
    place = TaskContext.get().partitionId() << 40
    conv, rows, fresh = None, [], False

    def block() -> dict:
        letters, units = [], []
        count = {"blank": 0, "duplicate": 0, "truncated": 0}
        for r in rows:
            letters += [r["role"][:1]] * r["copies"]
            first = not r["blank"] and not r["seen"]
            count["blank"] += r["copies"] * r["blank"]
            count["duplicate"] += 0 if r["blank"] else r["copies"] - first
            count["truncated"] += first and r["truncated"]
            units += [(r["role"][:1], not first, r["truncated"])] + [("", True, False)] * (r["copies"] - 1)
        turns = [r["turn"] for r in rows if r["turn"] is not None]
        paths = [
            {"start": s, "end": e, "cost": cost, "audit": audit}
            for s in ((EMPTY,) if fresh else (EMPTY, SYSTEM, USER, ASSISTANT)) for e, (cost, audit) in cheapest_edits(units, s).items()
        ]
        illegal = sum(a + b not in LEGAL for a, b in zip(letters, letters[1:]))
        return {"conv_id": conv, "part": {
            "place": place, "paths": paths, "illegal": illegal, "head": letters[0], "tail": letters[-1], **count,
            "low": turns[0] if turns else None, "high": turns[-1] if turns else None, "turns": len(set(turns)),
        }}

    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if rows and (r["conv_id"] != conv or len(rows) == BLOCK):
                out.append(block())
                place += 1
                rows, fresh = [], r["conv_id"] != conv
            conv = r["conv_id"]
            rows.append(r)
        if out:
            yield pa.RecordBatch.from_pylist(out, _plan_schema(batch.schema.field("conv_id").type))
        kind = batch.schema.field("conv_id").type
    if rows:
        yield pa.RecordBatch.from_pylist([block()], _plan_schema(kind))


_PATH = "struct<start: int, end: int, cost: long, audit: string>"
_PART = f"struct<place: long, paths: array<{_PATH}>, illegal: long, head: string, tail: string, blank: long, duplicate: long, truncated: long, low: long, high: long, turns: long>"


def _plan_schema(kind: pa.DataType) -> pa.Schema:
    path = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    long = {n: pa.int64() for n in ("illegal", "blank", "duplicate", "truncated", "low", "high", "turns")}
    names = ["illegal", "head", "tail", "blank", "duplicate", "truncated", "low", "high", "turns"]
    part = pa.struct([("place", pa.int64()), ("paths", pa.list_(path)), *((n, long.get(n, pa.string())) for n in names)])
    return pa.schema([("conv_id", kind), ("part", part)])


_TOTALS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _join_parts(column: pa.Array) -> pa.Array:
    """Faults, cost and audit of whole conversations from the parts of each, in order."""
    out = []
    for parts in column.to_pylist():
        total, best, turns, tail = dict.fromkeys(_TOTALS, 0), {EMPTY: (0, "")}, 0, None
        lows, high = [p["low"] for p in parts if p["low"] is not None], None
        for p in parts:
            for name in ("blank", "duplicate", "truncated", "illegal"):
                total[name] += p[name]
            total["illegal"] += tail is not None and tail + p["head"] not in LEGAL
            tail = p["tail"]
            if p["turns"]:
                turns += p["turns"] - (p["low"] == high)
                high = p["high"]
            after: dict[int, tuple[int, str]] = {}
            for path in p["paths"]:
                if path["start"] in best:
                    cost, audit = best[path["start"]]
                    found = cost + path["cost"], audit + path["audit"]
                    after[path["end"]] = min(found, after.get(path["end"], found))
            best = after
        total["gaps"] = high - lows[0] + 1 - turns if lows else 0
        total["cost"], audit = min(best[s] for s in (EMPTY, ASSISTANT) if s in best)
        out.append({**total, "audit": audit})
    return pa.array(out, pa.struct([*((n, pa.int64()) for n in _TOTALS), ("audit", pa.string())]))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Rows without a conv_id are left out; others are taken by turn, NULL first, and a NULL role or
    text counts as one space. A row is blank
    without any character but white space, a duplicate if role and text were seen earlier in its
    conversation, or truncated if its last such character is none of ``.!?``; only the first
    fault counts. Blank and duplicate rows must go, and a truncated row that stays adds to the
    cost. ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the turn
    numbers missing between the first and the last.

    Copies are counted before rows are put in order, and a long conversation is planned in
    blocks: for each state a block can start in, the cheapest edits for each state it can end in.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _faults(_rows(turns)).select("conv_id", "turn", "role", "digest", "copies", "blank", "seen", "truncated")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = written(ordered.mapInArrow(_plan, f"conv_id {kind}, part {_PART}"), "conversation-parts")
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    result = ", ".join(f"{n} long" for n in _TOTALS) + ", audit string"
    return joined.select("conv_id", F.arrow_udf(_join_parts, result)("parts").alias("r")).select("conv_id", "r.*")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, edit, role, text), places counting from 0.

    ``audits`` is what :func:`audit_conversations` found for the same ``turns``. Each conversation's
    rows come from one task, in order. That task holds one row at a time, however long the
    conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _rows(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")
    heads = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    together = heads.unionAll(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_order(F.col("text")))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, EMPTY, 0
        for batch in batches:
            out: list[tuple] = []
            for conv, head, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
                if head == 0:
                    audit, at, state, place = text, 0, EMPTY, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        state = _KEPT[role[:1], state] if edit == KEEP else _NEXT[state]
                        out.append((conv, place, edit, role if edit == KEEP else _ROLE[state], text))
                        place += 1
                while audit[at : at + 1] == INSERT:
                    state, at = _NEXT[state], at + 1
                    out.append((conv, place, INSERT, _ROLE[state], ""))
                    place += 1
            columns = list(zip(*out)) or [[]] * 5
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "edit", "role", "text"])

    return together.mapInArrow(repair, f"conv_id {kind}, place long, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines ``role:text`` of each conversation, whose rows come in order."""
    conv, digest, kind = None, None, None
    for batch in batches:
        out, kind = [], batch.schema.field(0).type
        for this, place, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
            if place == 0:
                if digest:
                    out.append((conv, digest.hexdigest()))
                conv, digest = this, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], kind), pa.array([d for _, d in out], pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of each row of ``conversations`` (conv_id), and a hash of its repair.

    A conversation without rows in ``turns`` has no fault, an empty audit and an empty repair.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    audits = written(audit_conversations(turns), "conversation-audits")
    digests = repaired_turns(turns, audits).mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")
    found = conversations.select("conv_id").where("conv_id is not null").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in _TOTALS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
