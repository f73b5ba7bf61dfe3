"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import heapq
import itertools
import random
import re

from pyspark.sql import functions as F

from airscore.llm import conversation_repair as repair
from airscore.llm.queries import repair_digest

WHOLE, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def search(symbols):
    """(cost, letters) of the cheapest edits, the first of them by letters: shortest paths over all edits."""
    heap, best = [(0, "", 0, "")], {}
    while heap:
        cost, letters, row, roles = heapq.heappop(heap)
        if row == len(symbols) and WHOLE.match(roles):
            return cost, letters
        steps = [(3, "I", row, roles + new) for new in "ua"]
        if row < len(symbols):
            symbol = symbols[row]
            steps.append((4, "D", row + 1, roles))
            if symbol != "x":
                extra = 3 * symbol.isupper()
                steps.append((extra, "K", row + 1, roles + symbol.lower()))
                steps += [(3 + extra, "R", row + 1, roles + new) for new in "ua"]
        for more, letter, to, now in steps:
            key, value = (to, now == "s", now[-1:]), (cost + more, letters + letter)
            if BEGUN.match(now) and value < best.get(key, (float("inf"), "")):
                best[key] = value
                heapq.heappush(heap, (*value, to, now))


def test_edits_are_the_cheapest_and_first_by_letters():
    rng = random.Random(4)
    cases = ["".join(s) for n in range(4) for s in itertools.product("xsuaoSUAO", repeat=n)]
    cases += ["".join(rng.choices("xsuaoSUAOuauaua", k=rng.randint(4, 25))) for _ in range(800)]
    for symbols in cases:
        cost, edits = repair.cheapest_edits(symbols)
        assert (cost, "".join(letter for letter, *_ in edits)) == search(symbols), symbols


# Made up for the test: each conversation has a fault of its own.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi. \n"),
    (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "No idea"),
    (3, None, None, None), (3, 1, "user", "Still there?"),
    (4, 5, "assistant", "\t"),
    (None, 0, "user", "Whose is this?"), (None, 1, "assistant", "Nobody's."),
]


def test_faults_and_repairs_of_odd_conversations(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS],
                                  "conv_id long, turn int, role string, text string, row string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_digest(turns).collect()}

    def row(gaps, blank, duplicate, truncated, illegal, cost, audit, *lines):
        return (gaps, blank, duplicate, truncated, illegal, cost, audit,
                hashlib.sha256("\n".join(lines).encode()).hexdigest())

    assert found == {
        1: row(0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.", "user:Hello?", "assistant:Hi. \n"),
        2: row(2, 0, 1, 1, 1, 7, "KDK", "user:Why?", "assistant:No idea"),
        3: row(0, 1, 0, 0, 1, 7, "DKI", "user:Still there?", "assistant:"),
        4: row(0, 1, 0, 0, 0, 4, "D"),
        None: row(0, 0, 0, 0, 0, 0, "KK", "user:Whose is this?", "assistant:Nobody's."),
    }
    assert repair_digest(turns.where(F.lit(False))).collect() == []


def test_one_long_conversation(spark):
    turns = spark.range(20_000).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Line "), F.col("id"), F.lit(".")).alias("text"))
    checked = repair.checked_turns(turns)
    plan = repair.plan_repairs(checked)
    assert plan.select("cost", "audit").first() == (0, "K" * 20_000)
    assert repair.repaired_turns(checked, plan).select("turn", "text").exceptAll(
        turns.select(F.col("turn").cast("int"), "text")).count() == 0
