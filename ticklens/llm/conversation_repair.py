"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong role.

A sound conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn.  As a grammar, with role initials as symbols:

    conversation -> (nothing) | pairs | s pairs
    pairs        -> u a | pairs u a

An LR parser reads the turns.  Where a turn doesn't fit, it follows all repairs at once:
it deletes the turn, gives it to another role, or inserts an empty one, each at a price.
The stacks of these attempts share their lower parts and so form a graph.  Attempts that
reach the same stack are merged, and the cheapest stays; of equally cheap ones, the one
whose list of actions is first in the alphabet.  As the rule for pairs recurs on the left,
stacks never grow, and the work is proportional to the turns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklens.llm.expressions import SPACE
from ticklens.session import ship_package

#: Prices.  A truncated turn that stays adds its own; keeping a sound turn is free.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: The parser: where a role leads from each state, how many states a finished rule takes off the stack, and
#: where ``pairs`` leads from the state below.
SHIFT = {
    ("start", "s"): "system",
    ("start", "u"): "asked",
    ("system", "u"): "asked",
    ("pairs", "u"): "asked again",
    ("asked", "a"): "answered",
    ("asked again", "a"): "answered again",
}
REDUCE = {"answered": 2, "answered again": 3}
GOTO = {"start": "pairs", "system": "pairs"}
ACCEPTED = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}

#: A stack is its top state and the stack below, which other stacks may share.
Stack = tuple[str, "Stack | None"]
Ways = dict[Stack, tuple[int, str]]
START: Stack = ("start", None)


def shifted(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of ``role``, all finished rules reduced; None if the turn doesn't fit."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def merge(ways: Ways, stack: Stack | None, way: tuple[int, str]) -> bool:
    """Keep the least (price, actions) of each stack; true if ``way`` is it."""
    if stack is None or (stack in ways and ways[stack] <= way):
        return False
    ways[stack] = way
    return True


@cache
def inserts(stack: Stack) -> Ways:
    """Every stack that inserted turns reach from this one."""
    ways: Ways = {stack: (0, "")}
    open_ = [stack]
    while open_:
        below = open_.pop()
        cost, actions = ways[below]
        for role in ROLES:
            above = shifted(below, role)
            if merge(ways, above, (cost + INSERT, actions + "I")):
                open_.append(above)
    return ways


@cache
def moves(stack: Stack, role: str, fault: str | None) -> Ways:
    """Every stack that one turn of the input leads to, with inserted turns before it."""
    ways: Ways = {}
    for below, (cost, actions) in inserts(stack).items():
        merge(ways, below, (cost + DELETE, actions + "D"))
        if fault in ("blank", "duplicate"):
            continue
        stays = cost + (TRUNCATED if fault else 0)
        merge(ways, shifted(below, role), (stays, actions + "K"))
        for other in ROLES:
            merge(ways, shifted(below, other), (stays + REROLE, actions + "R"))
    return ways


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Price and actions of the best repair of (role initial, fault) turns: Keep, Rerole, Delete and Insert."""
    settled, ways = [], {START: (0, "")}
    for number, (role, fault) in enumerate(turns, 1):
        after: Ways = {}
        for stack, (cost, actions) in ways.items():
            for above, (more, action) in moves(stack, role, fault).items():
                merge(after, above, (cost + more, actions + action))
        ways = after
        if number % 1000 == 0:  # what all attempts have in common needs no copying any more
            common = os.path.commonprefix([actions for _, actions in ways.values()])
            settled.append(common)
            ways = {stack: (cost, actions[len(common) :]) for stack, (cost, actions) in ways.items()}
    ends: Ways = {}
    for stack, (cost, actions) in ways.items():
        for above, (more, action) in inserts(stack).items():
            if above[0] in ACCEPTED:
                merge(ends, START, (cost + more, actions + action))
    cost, actions = ends[START]
    return cost, "".join([*settled, actions])


def repaired(turns: list[tuple[str, str]], actions: str) -> list[dict[str, str]]:
    """The (role, text) turns after the actions."""
    rest, result = iter(turns), []
    for action in actions:
        role, text = ("", "") if action == "I" else next(rest)
        if action == "D":
            continue
        if action != "K":
            role = "assistant" if result and result[-1]["role"].startswith("u") else "user"
        result.append({"role": role, "text": text})
    return result


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", _TURNS)]
)


def _row(conv_id: int | None, rows: list[dict]) -> dict:
    rows = [row for row in rows if row["role"] is not None]
    days = {row["turn"] for row in rows} - {None}
    faults = [row["fault"] for row in rows]
    initials = [row["role"][:1] for row in rows]
    cost, audit = cheapest(list(zip(initials, faults)))
    return {
        "conv_id": conv_id,
        "gaps": max(days) - min(days) + 1 - len(days) if days else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired([(row["role"], row["text"]) for row in rows], audit),
    }


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = (row for batch in batches for row in batch.to_pylist())
    done: list[dict] = []
    for conv_id, rows in groupby(turns, key=lambda row: row["conv_id"]):
        done.append(_row(conv_id, list(rows)))
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done, schema=_REPORT)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema=_REPORT)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and the repaired turns.

    ``turns`` has conv_id, turn, role and text.  Turns are read in order of ``turn``, nulls
    first, equal ones by role and text.  A null role or text counts as one space, and turns
    without conv_id form one conversation.  The result has conv_id and

    * gaps: turn numbers missing between the first and the last;
    * blank, duplicate, truncated: turns without a visible character, turns whose role and text
      stood before, turns that don't end in ``.``, ``!`` or ``?``; only the first fault counts;
    * illegal: neighbours whose roles can't follow each other;
    * cost and audit: price and initials of the actions (Keep, Rerole, Delete, Insert);
    * repaired: the turns after the repair, as role and text.

    ``conversations`` may name, by conv_id, conversations to report even if they have no turn.
    """
    ship_package(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    if conversations is not None:
        nothing = F.lit(None)
        ids = conversations.select("conv_id").distinct()
        rows = rows.unionByName(ids.select("conv_id", *[nothing.alias(c) for c in ("turn", "role", "text")]))
    visible = F.regexp_replace("text", f"^{SPACE}|{SPACE}$", "")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")
    )
    # Dealt by conversation once, with all rows that a conversation has: no later step may bring rows of it from elsewhere.
    rows = rows.repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy").mapInArrow(
        _repair,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired array<struct<role:string,text:string>>",
    )


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults and repairs of ``repair``, with a digest in place of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repair(turns, conversations).select(
        "*", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    ).drop("repaired")


def run_conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each stored conversation, and its cheapest repair."""
    return repair_report(spark.read.parquet(f"{data_dir}/conversations.parquet"))
