"""Repairs of conversations: equal to a search of all edits; all turns are made up for the tests."""

import heapq
import random
import re

import pytest

from rakecast.llm.repair import applied, judged, repair, repair_digests, repair_of


def every_edit(turns):
    """The cheapest edits by a search over (turn, roles so far) that knows nothing of states or spans."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles) in seen or len(roles) > 2 * len(turns) + 3:
            continue
        seen.add((at, roles))
        moves = [(3, "I", 0, r) for r in "ua"]
        if at < len(turns):
            t = turns[at]
            moves.append((4, "D", 1, ""))
            if t != "x":
                extra = 3 if t.isupper() or t == "+" else 0
                moves += [(3 + extra, "R", 1, r) for r in "ua"] + ([(extra, "K", 1, t.lower())] if t not in "-+" else [])
        for more, letter, step, role in moves:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + letter, at + step, roles + role))


@pytest.mark.parametrize("seed", range(3))
def test_cheapest_and_first_in_order(seed):
    rng = random.Random(seed)
    for _ in range(400):
        turns = "".join(rng.choice("suaSUAx-+ua") for _ in range(rng.randrange(8)))
        assert repair_of(turns) == every_edit(turns)


def test_long_conversation():
    turns = "s" + "ua" * 3000 + "uu" + "ua" * 50
    cost, edits = repair_of(turns)
    assert cost == 3 and len(edits) == len(turns) + edits.count("I")
    assert re.fullmatch("s(ua)+", "".join(r[0] for r, _ in applied(edits, [({"s": "system", "u": "user", "a": "assistant"}[t], "") for t in turns])))


def test_faults():
    rows = [(None, "system", "Be kind."), (1, "user", "Hello"), (1, "user", "Hello"), (4, "tool", " \t"), (5, "assistant", "Hi! \n"), (9, "user", "Bye.")]
    got = judged(rows)
    assert {k: got[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {"gaps": 5, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3}
    assert got["cost"] == 3 + 4 + 4 + 3 and got["audit"] == "KKDDKKI"
    assert [t["role"] for t in got["repaired"]] == ["system", "user", "assistant", "user", "assistant"]


def test_rows_in_any_order_and_odd_rows(spark):
    rows = [(k, t, r, x, "extra") for k in range(300) for t, r, x in [(2, "assistant", "Yes."), (1, "user", f"Is it {k}?"), (0, "system", "Answer.")]]
    rows += [(900, None, None, None, None), (901, 1, "user", "Is it?", None), (901, 1, "user", "Is it?", None), (902, 1, "", "Why?", None), (903, 0, "user", "long. " * 200_000, None)]
    turns = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "conv_id long, turn long, role string, text string, audit string").repartition(5)
    ids = spark.createDataFrame([(k,) for k in [*range(300), 900, 901, 902, 903, 904, 904]], "conv_id long")
    got = {r.conv_id: r for r in repair(turns, ids).collect()}
    assert len(got) == 305 and all(got[k].audit == "KKK" and got[k].cost == 0 for k in range(300))
    assert got[300 - 1].repaired[1].text == "Is it 299?"
    assert {k: (got[k].audit, got[k].cost) for k in range(900, 905)} == {900: ("D", 4), 901: ("KDI", 7), 902: ("D", 4), 903: ("KI", 3), 904: ("", 0)}
    empty = repair_digests(repair(turns.limit(0), ids)).first()
    assert empty.cost == 0 and empty.repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
