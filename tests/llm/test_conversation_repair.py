"""Conversation repair against a search through all short lists of actions."""

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from ticklens.llm import conversation_repair as repair

TURNS = "conv_id bigint, turn bigint, role string, text string"
FAULTS = [None, "blank", "truncated"]


def plainly(turns):
    """The least (cost, actions) over every choice of an action per turn, with up to three inserts."""
    best = None
    for n_inserts in range(4):
        for spots in itertools.combinations_with_replacement(range(len(turns) + 1), n_inserts):
            for actions in itertools.product("DKR", repeat=len(turns)):
                for roles in itertools.product("ua", repeat=n_inserts + actions.count("R")):
                    new, cost, audit, out = iter(roles), 0, "", ""
                    for i in range(len(turns) + 1):
                        for _ in range(spots.count(i)):
                            cost, audit, out = cost + 5, audit + "I", out + next(new)
                        if i == len(turns):
                            break
                        role, fault = turns[i]
                        audit += actions[i]
                        if actions[i] == "D":
                            cost += 2
                            continue
                        cost += (actions[i] == "R") + 5 * (fault == "truncated") + 1000 * (fault == "blank")
                        out += next(new) if actions[i] == "R" else role
                    if re.fullmatch("(s?(ua)+)?", out) and (best is None or (cost, audit) < best):
                        best = cost, audit
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_repair_of_every_short_conversation(length):
    turns_of_length = itertools.product(itertools.product("suax", FAULTS), repeat=length)
    for turns in itertools.islice(turns_of_length, 0, None, 7 if length == 3 else 1):
        assert repair.cheapest(list(turns)) == plainly(turns), turns


def test_long_conversations_are_settled_on_the_way():
    turns = [("s", None)] + [("u", None), ("a", None), ("a", "blank")] * 4000
    assert repair.cheapest(turns) == (8000, "K" + "KKD" * 4000)


# Made-up chat turns with one fault of each kind.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, 4, "assistant", "Three! \n"),
    (3, None, None, None), (3, None, "user", "So?"),
    (None, 5, "tool", "x."), (None, 6, "assistant", "y."),
]


def test_faults_repairs_and_turns(spark):
    frame = spark.createDataFrame(CHATS, TURNS).withColumn("cost", F.lit("x")).withColumn("fault", F.lit("x"))
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    rows = {row[0]: tuple(row[1:]) for row in repair.repair(frame, ids).collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]),
        2: (2, 0, 1, 1, 2, 4, "KDDK", [("user", "One."), ("assistant", "Three! \n")]),
        3: (0, 1, 0, 0, 1, 4, "DD", []),
        None: (0, 0, 0, 0, 1, 1, "RK", [("user", "x."), ("assistant", "y.")]),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }
    digests = {row.conv_id: row.repaired_sha256 for row in repair.repair_report(frame, ids).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Three! \n").hexdigest()
    assert digests[9] == hashlib.sha256(b"").hexdigest()
    assert repair.repair(frame.limit(0)).count() == 0


def test_each_conversation_is_reported_once_however_many_tasks_hold_the_turns(spark):
    # Made-up turns for several tasks, while the list of conversations fits one.
    turns = spark.range(2000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(sha2(string(id), 512), sha2(string(-id), 512), '.') AS text",
    )
    sizes = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    for name, size in sizes.items():
        spark.conf.set(name, size)
    try:
        report = repair.repair_report(turns, turns).select("conv_id", "audit").collect()
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert sorted(map(tuple, report)) == [(conv_id, "KK") for conv_id in range(1000)]
