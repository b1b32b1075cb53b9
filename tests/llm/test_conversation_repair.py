"""Conversation repair against a search through all edits. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from quarry.llm.conversation_repair import repair_reports, repaired_rows

SCHEMA = "conv_id long, turn long, role string, text string, copy string, fault string"
BLANK = " \t\n\x0b\f\r"


def expected(rows: list[tuple]) -> tuple:
    """Report of one conversation by trying every sequence of edits."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(BLANK)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    ways = [(0, "", ())]
    for (_, role, text), fault in zip(rows, faults):
        steps = [(2, "D", ())]
        if fault in ("", "truncated"):
            extra = 5 if fault else 0
            steps += [(extra, "K", ((role, text),))] + [(extra + 1, "R", ((r, text),)) for r in ("user", "assistant")]
        ways = [(c + d, a + e, m + n) for c, a, m in with_inserts(ways) for d, e, n in steps]
        ways = [w for w in ways if re.fullmatch("(s?(ua)*u?)?", initials(w))]
    ways = [w for w in with_inserts(ways) if re.fullmatch("(s?(ua)+)?", initials(w))]
    cost, audit, messages = min(ways, key=lambda w: w[:2])
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest())


def initials(way: tuple) -> str:
    return "".join(r[:1] or "-" for r, _ in way[2])


def with_inserts(ways: list[tuple]) -> list[tuple]:
    more = [(c + 5, a + "I", (*m, (r, ""))) for c, a, m in ways for r in ("user", "assistant")]
    more = [w for w in more if re.fullmatch("s?(ua)*u?", initials(w))]
    twice = [(c + 5, a + "I", (*m, (r, ""))) for c, a, m in more for r in ("user", "assistant")]
    return ways + more + [w for w in twice if re.fullmatch("s?(ua)*u?", initials(w))]


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    draw = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    texts = ["Hello.", "Why?", "An answer!", "cut off", " \n\t", None, "Fine. \n", "été", "Hm. "]
    out = {k: [(draw.choice([None, *range(7)]), draw.choice(roles), draw.choice(texts[:3] if k % 2 else texts))
               for _ in range(draw.randint(1, 4 + (k % 9 == 0)))] for k in range(200)}
    out[1000] = [(k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(4)]
    return out


def frame(spark, conversations):
    rows = [(k, *row, "clash", "clash") for k, rows in conversations.items() for row in rows]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_cheapest_repair_equals_search_through_all_edits(spark, conversations):
    got = {r[0]: tuple(r[1:]) for r in repair_reports(frame(spark, conversations)).collect()}
    assert got == {k: expected(rows) for k, rows in conversations.items()}
    assert got[1000][-2] == "KKKK"


def test_repaired_rows_have_the_reported_hash(spark, conversations):
    rows = frame(spark, conversations)
    reports = repair_reports(rows)
    lines: dict[int, list] = {k: [] for k in conversations}
    for r in repaired_rows(rows, reports).orderBy("conv_id", "place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()} == \
        {r["conv_id"]: r["repaired_sha256"] for r in reports.collect()}


def test_long_conversation_and_missing_rows(spark):
    roles = ["user", "user", "assistant"]
    long = [(7, k, roles[k % 3], f"Line {k}.", None, None) for k in range(30000)] + [(None, 1, "user", "Hi.", None, None)]
    listed = spark.createDataFrame([(7,), (8,), (8,), (None,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_reports(spark.createDataFrame(long, SCHEMA), listed).collect()}
    assert set(got) == {7, 8, None} and got[7]["illegal"] == 10000 and got[7]["gaps"] == 0
    assert len(got[7]["audit"].replace("I", "")) == 30000 and got[None]["audit"] == "D"
    assert tuple(got[8])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_reports(nothing).collect() == [] and repaired_rows(nothing, repair_reports(nothing)).collect() == []
