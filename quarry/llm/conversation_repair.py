"""Conversations brought back to the order of roles that chat training expects.

A conversation is well formed if the initials of its roles read ``(s?(ua)+)?``: at most one
system message, then pairs of user and assistant. Faulty ones are repaired by a generalised
LR parse. Every row may be kept, given another role or deleted, and rows may be inserted; all
ways to go on are followed at once on one graph-structured stack. Ways that reach the same
stack top can only go on alike, so they merge and the one with the least (cost, audit) stays.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import slices

# Grammar table: which role may follow at each stack top. A top is named by its last role.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
TOPS = tuple(NEXT)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

SOUND, UNUSABLE, CUT = 0, 1, 2
END = ("", SOUND)
OWN_TEXT = None

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@cache
def _moves(row: tuple[str, int]) -> dict[tuple[str, str], tuple]:
    """Cheapest (cost, edits, messages) from one stack top to another over a row, given by its
    role's initial and fault. Messages are (role or None for the row's own, text or None)."""
    initial, fault = row
    best: dict[tuple[str, str], tuple] = {}

    def offer(start: str, top: str, cost: int, edits: str, messages: tuple) -> None:
        if (start, top) not in best or (cost, edits) < best[start, top][:2]:
            best[start, top] = (cost, edits, messages)

    for start in TOPS:
        top, edits, messages = start, "", ()
        for count in range(3):  # after two inserted rows the top repeats
            cost = INSERT * count
            if row == END:
                offer(start, top, cost, edits, messages)
            else:
                offer(start, top, cost + DELETE, edits + "D", messages)
            if row != END and fault != UNUSABLE:
                cost += TRUNCATED * (fault == CUT)
                if initial in NEXT[top]:
                    offer(start, NEXT[top][initial], cost, edits + "K", (*messages, (None, OWN_TEXT)))
                for role in ROLES.keys() & NEXT[top].keys():
                    offer(start, role, cost + REROLE, edits + "R", (*messages, (ROLES[role], OWN_TEXT)))
            role = next(r for r in ROLES if r in NEXT[top])
            top, edits, messages = role, edits + "I", (*messages, (ROLES[role], ""))
    return best


@cache
def _advance(tops: tuple, row: tuple[str, int]) -> tuple[int, tuple, dict]:
    """All stack tops after a row: what the cheapest costs more, the new tops and their links.

    ``tops`` holds (top, extra cost over the cheapest, place of its audit in ASCII order).
    Audits of different tops end in a row's edit and hold as many of them, so none is the
    beginning of another and their order never changes later.
    """
    merged: dict[str, tuple] = {}
    for start, extra, place in tops:
        for (origin, top), (cost, edits, messages) in _moves(row).items():
            way = (extra + cost, place, edits, start, messages)
            if origin == start and (top not in merged or way[:3] < merged[top][:3]):
                merged[top] = way
    # Leave out tops that another one can always replace at less cost; so few sets of tops
    # occur, and each is worked out once.
    cost = {top: merged[top][0] if top in merged else 1 << 60 for top in TOPS}
    limits = {"": cost["a"] + DELETE, "s": cost["a"], "u": cost["a"] + INSERT, "a": cost["u"] + INSERT}
    if row != END:
        merged = {top: way for top, way in merged.items() if cost[top] <= limits[top]}
    least = min(way[0] for way in merged.values())
    order = sorted(merged, key=lambda top: merged[top][1:3])
    return (least, tuple((top, merged[top][0] - least, place) for place, top in enumerate(order)),
            {top: (way[3], way[2], way[4]) for top, way in merged.items()})


class _Parse:
    """The open parse of one conversation. Per row it keeps a link to shared tables, never a
    text: each stack top has a running hash of the conversation repaired that way."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.cost, self.tops, self.links = conv_id, 0, (("", 0, 0),), []
        self.hashes: dict[str, object] = {"": None}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.turns, self.first, self.last, self.before, self.illegal = 0, None, None, "", 0

    def read(self, turn: int | None, role: str, text: str, fault: str) -> None:
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        pair = self.before + (role[:1] or "-")
        self.illegal += len(pair) > 1 and pair not in ("su", "ua", "au")
        self.before = pair[-1]
        self._follow((role[:1] or "-", {"": SOUND, "truncated": CUT}.get(fault, UNUSABLE)), role, text)

    def _follow(self, row: tuple[str, int], role: str = "", text: str = "") -> None:
        more, self.tops, links = _advance(self.tops, row)
        self.cost += more
        self.links.append(links)
        hashes = {}
        for top, (start, _, messages) in links.items():
            done = self.hashes[start]
            if messages:
                lines = "\n".join(f"{role if r is None else r}:{text if t is OWN_TEXT else t}" for r, t in messages)
                done, lines = (hashlib.sha256(), lines) if done is None else (done.copy(), "\n" + lines)
                done.update(lines.encode())
            hashes[top] = done
        self.hashes = hashes

    def report(self) -> tuple:
        self._follow(END)
        extra, _, top = min((extra, place, top) for top, extra, place in self.tops if top in COMPLETE)
        digest = (self.hashes[top] or hashlib.sha256()).hexdigest()
        edits = []
        for links in reversed(self.links):
            top, step, _ = links[top]
            edits.append(step)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"],
                self.illegal, self.cost + extra, "".join(reversed(edits)), digest)


def with_faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, copy and each row's first fault: ``blank``, ``duplicate`` (of an
    earlier row with its role and text), ``truncated`` (no closing mark) or empty."""
    end = F.expr("trim(TRAILING ' \\t\\n\\u000b\\f\\r' FROM text)")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
            .withColumn("copy", F.row_number().over(earlier))
            .withColumn("fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")))


_ORDER = ["turn", "role", "text", "copy"]


def repair_reports(rows: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation.

    Rows are taken by turn, rows without one first, ties by role and text. Blank and repeated
    rows must be deleted. Keeping costs 0, another role 1, deleting 2, inserting an empty row 5,
    and a truncated row that stays 5 more. Returns per conversation gaps (missing turns), the
    rows by first fault, ``illegal`` (neighbours in wrong order), cost, audit (an initial per
    edit: Keep, Rerole, Delete, Insert; the first in ASCII order of equally cheap ones) and the
    SHA-256 of the repaired ``role:text`` lines. ``repaired_rows`` carries the edits out.

    ``listed`` names conversations (conv_id) to report even if none of their rows is left.
    Null roles and texts count as empty. Rows without a conv_id form one conversation. A very
    long conversation passes through one task in order, as its hash needs, but only as a stream.
    """
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (field.split() for field in REPORT.split(", "))])

    def parse(batches):
        parse = None
        for batch in slices(batches):
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))
            for conv_id, *row in zip(*columns):
                if parse is None or conv_id != parse.conv_id:
                    done += [] if parse is None else [parse.report()]
                    parse = _Parse(conv_id)
                parse.read(*row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if parse is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(parse.report(), schema)], schema=schema)

    reports = (with_faults(rows).repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
               .mapInArrow(parse, REPORT))
    if listed is None:
        return reports
    ids = listed.select(F.col("conv_id").cast("long").alias("__id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return (ids.join(reports, F.col("__id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("__id").alias("conv_id"),
                    *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in reports.columns[1:]]))


def repaired_rows(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text) of all conversations after their repair; inserted rows
    have no turn."""
    in_order = Window.partitionBy("conv_id").orderBy(*_ORDER)
    numbered = with_faults(rows).withColumn("n", F.row_number().over(in_order)).drop("fault", "copy")
    by_edit = Window.partitionBy("conv_id").orderBy("at")
    inserted = F.col("edit") == "I"
    edits = (reports.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
             .withColumn("n", F.when(~inserted, F.count_if(~inserted).over(by_edit))))
    same = edits["conv_id"].eqNullSafe(numbered["conv_id"]) & (edits["n"] == numbered["n"])
    kept = (edits.join(numbered, same, "left").where("edit <> 'D'")
            .select(edits["conv_id"], "at", "edit", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("place", F.row_number().over(by_edit)))
    opened = F.first((F.col("edit") == "K") & F.col("role").startswith("s")).over(by_edit).cast("int")
    due = F.when((F.col("place") - opened) % 2 == 1, ROLES["u"]).otherwise(ROLES["a"])
    return kept.select("conv_id", "place", "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"), "text")
