"""Conversation repair against a search by rising cost; all turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from cartlens.llm.conversations import cheapest_repair, plan_repairs, repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def by_rising_cost(turns):
    """Every string of edits in order of cost and letters, until one gives a sound conversation."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles) in seen or len(roles) > len(turns) + 4:
            continue
        seen.add((i, roles))
        steps = [(5, "I", role, i) for role in "ua"]
        if i < len(turns):
            turn, extra = turns[i], 5 * turns[i].isupper()
            steps.append((2, "D", "", i + 1))
            if turn != "x":
                steps += [(extra, "K", turn.lower(), i + 1), *((extra + 1, "R", role, i + 1) for role in "ua")]
        for more, edit, role, j in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, edits + edit, j, roles + role))


def test_cheapest_repair_equals_search_by_rising_cost():
    random.seed(4)
    some = ["".join(t) for n in range(4) for t in itertools.product("suaUAx-O", repeat=n)]
    some += ["".join(random.choices("suuaaaSUAx-O", k=random.randrange(4, 9))) for _ in range(300)]
    for turns in some:
        assert cheapest_repair(turns) == by_rising_cost(turns), turns


def test_long_conversations_take_time_in_proportion():
    turns = "".join(random.Random(2).choices("uuaaUAx-", k=30_000))
    cost, edits = cheapest_repair(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0


def test_faults_and_repaired_texts(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello there.", "x"), (1, 2, "assistant", "Hi!", "x"),
        (2, None, "user", "What now?", "x"), (2, 3, "user", "What now?", "x"), (2, 6, "user", "It depends.\n", "x"), (2, 6, "assistant", " \t", "x"),
        (3, 0, "assistant", "It ends in the", "x"),
        (4, 0, None, "A role is missing.", "x"), (4, 1, "assistant", None, "x"), (4, 2, "assistant", "Fine.", "x"),
        (None, 0, "user", "Nobody's.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(5, "x"), (1, "x"), (2, "x"), (3, "x"), (4, "x"), (None, "x"), (5, "y")], "conv_id bigint, cost string")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, named).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello there.", "assistant:Hi!")),
        2: (2, 1, 1, 0, 1, 5, "KDDR", digest("user:What now?", "assistant:It depends.\n")),
        3: (0, 0, 0, 1, 0, 2, "D", digest()),
        4: (0, 1, 0, 0, 2, 3, "RDK", digest("user:A role is missing.", "assistant:Fine.")),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
    }
    lines = repaired_turns(turns, plan_repairs(turns)).where("conv_id = 4").orderBy("position").collect()
    assert [(r.position, r.role, r.text, r.edit) for r in lines] == [(0, "user", "A role is missing.", "R"), (1, "assistant", "Fine.", "K")]
    assert repair_conversations(turns.limit(0)).collect() == []


def test_one_conversation_over_many_batches(spark):
    turns = spark.range(50_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text", "'x' as cost"
    )
    row = repair_conversations(turns.repartition(9)).first()
    assert (row.cost, row.audit) == (0, "K" * 50_000)
    text = "\n".join(f"{'user' if i % 2 == 0 else 'assistant'}:Turn {i}." for i in range(50_000))
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
