"""Find broken turns of conversations and repair them at the least cost.

A repaired conversation is empty or has turns of a user and an assistant in
alternation, the user first and the assistant last, possibly after one turn of
the system. Rows may be kept, given another role, deleted, or joined by new
empty turns. The cheapest repair follows from a dynamic program whose column is
the cost of repairing the rest of the conversation, one value for each state
that the roles so far can be in. Less their minimum, few different columns ever
occur. So the step over every possible block of rows is computed beforehand, and
a conversation is processed from its end by looking its blocks up. The edits are
then read off from the start; each block is expanded backward once more for the
columns between its rows, which show every edit that some cheapest repair makes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airscore.llm.text import SPACES
from airscore.session import ship_package

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Role initials that may stand next to each other.
LEGAL_PAIRS = ["su", "ua", "au"]
ROLES = {"u": "user", "a": "assistant"}
VISIBLE = r"[^\x20\x09-\x0D]"

# States: nothing yet, only a system turn, last turn of a user, last turn of an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The only role that a new or relabelled turn can have in each state.
WANTED = ["u", "u", "a", "u"]

# A row is written as one character: its role initial, upper-case if it is truncated, "x" if it must
# go, "o" or "O" if its role has no place. "-" fills the first block up.
SYMBOLS = "-xsuaoSUAO"
BLOCK = 3
Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """Let new turns come first wherever that is cheaper."""
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[FOLLOWS[q, WANTED[q]]]) for q, c in enumerate(costs)]
    return tuple(costs)


FAR = 10**6
END = _with_inserts([0, FAR, FAR, 0])


def _row_edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what may be done with a row, by the letter of the edit."""
    if symbol == "-":
        yield "", 0, state
        return
    yield "D", DELETE_COST, state
    if symbol != "x":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if (state, symbol.lower()) in FOLLOWS:
            yield "K", extra, FOLLOWS[state, symbol.lower()]
        yield "R", RELABEL_COST + extra, FOLLOWS[state, WANTED[state]]


@lru_cache(maxsize=None)
def _before(symbol: str, rest: Costs) -> tuple[Costs, int]:
    """The column before a row, less its minimum, and that minimum."""
    costs = _with_inserts([min(cost + rest[to] for _, cost, to in _row_edits(symbol, q)) for q in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=1)
def block_table() -> dict[tuple[str, Costs], tuple[Costs, int]]:
    """The step over every block of ``BLOCK`` rows from every column that can occur."""
    table, waiting, known = {}, [END], {END}
    while waiting:
        rest = waiting.pop()
        for rows in product(SYMBOLS, repeat=BLOCK):
            column, total = rest, 0
            for symbol in reversed(rows):
                column, least = _before(symbol, column)
                total += least
            table["".join(rows), rest] = column, total
            if column not in known:
                known.add(column)
                waiting.append(column)
    return table


def cheapest_edits(symbols: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """The least cost and its edits (letter, row, role), of all cheapest ones the first by their letters.

    Letters: D deletes a row, I inserts a turn, K keeps a row, R gives it another
    role. ``row`` counts from 0 and is None for a new turn; ``role`` is the given one.
    """
    table, fill = block_table(), -len(symbols) % BLOCK
    padded = "-" * fill + symbols
    after, total = [END], 0
    for at in range(len(padded) - BLOCK, -1, -BLOCK):
        column, cost = table[padded[at:at + BLOCK], after[-1]]
        after.append(column)
        total += cost
    total += after.pop()[START] if padded else END[START]
    edits: list[tuple[str, int | None, str | None]] = []
    state = START

    def insert() -> None:
        nonlocal state
        edits.append(("I", None, ROLES[WANTED[state]]))
        state = FOLLOWS[state, WANTED[state]]

    for at in range(0, len(padded), BLOCK):
        steps = [(after.pop(), 0)]
        for symbol in reversed(padded[at:at + BLOCK]):
            steps.append(_before(symbol, steps[-1][0]))
        for row, symbol in enumerate(padded[at:at + BLOCK], at - fill):
            (column, least), rest = steps.pop(), steps[-1][0]
            while True:
                fits = [(edit, to) for edit, cost, to in _row_edits(symbol, state)
                        if cost + rest[to] == column[state] + least]
                if fits and fits[0][0] in ("", "D"):
                    break
                if INSERT_COST + column[FOLLOWS[state, WANTED[state]]] != column[state]:
                    break
                insert()
            edit, to = fits[0]
            if edit:
                edits.append((edit, row, ROLES[WANTED[state]] if edit == "R" else None))
            state = to
    while END[state]:
        insert()
    return total, edits


def checked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``row`` in the conversation, from 0, and its first ``fault``, if any.

    Takes (conv_id, turn, role, text); other columns are dropped. Rows go by
    turn, those without one first, and then by role and text. Faults: "blank",
    "duplicate" (role and text seen earlier) and "truncated" (does not end with a
    mark that ends a sentence). ``illegal`` tells whether the role cannot follow
    the one before. A null role or text counts as an empty one.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(ordered), F.left("role", F.lit(1)))
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank")
             .when(F.col("seen") > 1, "duplicate")
             .when(~F.rtrim(F.translate("text", SPACES, " " * len(SPACES))).rlike(r"[.!?]\z"), "truncated"))
    # One shuffle by conversation serves both windows.
    return (rows.repartition("conv_id").withColumn("seen", F.row_number().over(same))
            .withColumns({"row": F.row_number().over(ordered) - 1,
                          "illegal": F.coalesce(~pair.isin(LEGAL_PAIRS), F.lit(False))})
            .select("conv_id", "turn", "role", "text", "row", fault.alias("fault"), "illegal"))


def _symbol() -> Column:
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = pa.list_(pa.struct([("row", pa.int32()), ("new_role", pa.string())]))
    for batch in batches:
        found = [cheapest_edits(s) for s in batch["symbols"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*[c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "symbols"],
             pa.array([cost for cost, _ in found], pa.int64()),
             pa.array(["".join(e[0] for e in edits) for _, edits in found], pa.string()),
             pa.array([[{"row": row, "new_role": role} for letter, row, role in edits if letter != "D"]
                       for _, edits in found], kept)],
            [*[n for n in batch.schema.names if n != "symbols"], "cost", "audit", "kept"])


def plan_repairs(checked: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the least cost, the edits and the turns that result.

    Takes the result of ``checked_turns``. ``audit`` holds the letters of the edits
    in order (see ``cheapest_edits``). ``kept`` has for every turn of the result the
    row it comes from, null for a new one, and the role it is given, if any. ``gaps``
    counts the turn numbers missing between the first and the last. Only one
    character of each turn is gathered for a conversation, never its texts.
    """
    ship_package(checked.sparkSession)
    turn = F.col("turn").cast("long")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", _symbol().alias("s")))),
                                       lambda x: x["s"]), "")
    found = checked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *faults, F.count_if("illegal").alias("illegal"), symbols.alias("symbols"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.drop("symbols").schema)
    return found.mapInArrow(_plan, f"{columns}, cost long, audit string, kept array<struct<row:int,new_role:string>>")


def repaired_turns(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the turns of all repaired conversations, numbered anew from 0.

    Conversations of which nothing is left give no rows.
    """
    wanted = plans.select("conv_id", F.posexplode("kept").alias("turn", "k")).select(
        "conv_id", "turn", "k.row", "k.new_role").alias("w")
    same = F.col("w.conv_id").eqNullSafe(F.col("c.conv_id")) & (F.col("w.row") == F.col("c.row"))
    return wanted.join(checked.alias("c"), same, "left").select(
        "w.conv_id", "w.turn", F.coalesce("w.new_role", "c.role").alias("role"),
        F.coalesce("c.text", F.lit("")).alias("text"))
