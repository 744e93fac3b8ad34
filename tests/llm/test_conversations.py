"""Conversation repair against trying the cheapest edits in another way. All turns are made up for these tests."""

import hashlib
import random

from wellspring.llm import conversations
from wellspring.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, repaired turns), by extending every beginning of a sound conversation turn by turn."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    seen, best = set(), {"": (0, "", ())}

    def with_insertions(best):
        for _ in range(4):
            for last, (cost, audit, kept) in list(best.items()):
                for role in after[last]:
                    new = (cost + 2, audit + "I", (*kept, (NAMES.get(role), "")))
                    if role != "s" and new[:2] < best.get(role, (1e9,))[:2]:
                        best[role] = new
        return best

    best = with_insertions(best)
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        must_go, extra = not end or (role, text) in seen, end not in ".!?"
        seen.add((role, text))
        options = []
        for last, (cost, audit, kept) in best.items():
            options.append((last, (cost + 3, audit + "D", kept)))
            for to in "" if must_go else after[last]:
                if role[:1] == to:
                    options.append((to, (cost + extra, audit + "K", (*kept, (role, text)))))
                if to != "s":
                    options.append((to, (cost + 2 + extra, audit + "R", (*kept, (NAMES[to], text)))))
        best = with_insertions({last: min((o for at, o in options if at == last), key=lambda o: o[:2]) for last in {at for at, _ in options}})
    return min((best[last] for last in ("", "a") if last in best), key=lambda o: o[:2])


def check(spark, convs):
    rows = [(i, n, role, text) for i, turns in convs.items() for n, (role, text) in enumerate(turns)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    reports = {r["conv_id"]: (r["cost"], r["audit"]) for r in repair.reports.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repair.turns).collect()}
    kept = {}
    for r in sorted(repair.turns.where("edit <> 'D'").collect(), key=lambda r: r["place"]):
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for i, turns in convs.items():
        cost, audit, want = cheapest(turns)
        assert reports[i] == (cost, audit)
        assert tuple(kept.get(i, ())) == want
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in want).encode()).hexdigest()


def some_turns(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", " ", "and then", f"Turn {rng.random()}.", f"Half {rng.random()}"])) for _ in range(n)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    check(spark, {i: some_turns(rng, rng.randrange(1, 9)) for i in range(200)})


def test_long_conversations_are_combined_from_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TURNS", 4)
    monkeypatch.setattr(conversations, "BLOCKS", 3)
    rng = random.Random(8)
    check(spark, {i: some_turns(rng, n) for i, n in enumerate([1, 90, 5, 40])})


def test_faults_gaps_and_odd_rows(spark):
    rows = [
        (1, 0, "user", "Where is the well?"), (1, 3, "user", "Where is the well?"), (1, 4, "assistant", "Behind the"), (1, 4, "assistant", " "),
        (None, None, "user", None), (None, None, None, "Hm."), (2, None, "assistant", "Alone."),
    ]
    df = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], f"{SCHEMA}, seq long, edit string, first long")
    reports = {r.pop("conv_id"): r for r in (r.asDict() for r in repair_conversations(df).reports.collect())}
    assert reports[1] == {"gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 7, "audit": "KDDK"}
    assert reports[None]["blank"] == 1 and reports[None]["gaps"] == 0 and reports[2]["audit"] == "IK"
    empty = repair_conversations(df.limit(0))
    assert empty.reports.count() == 0 and empty.turns.count() == 0 and conversation_digests(empty.turns).count() == 0
