"""Conversation repair against a search of all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from corpus import by_id

from cinerank.llm.conversation_repair import Repair, repair_conversations, repair_report

TURNS = "conv_id long, turn int, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Try every way to keep, rename and delete the rows, with every number of turns inserted between."""
    faults, best = faults_of(rows), None
    gap = ["", "u", "a", "ua", "au"]
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for fault in faults]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(gap, repeat=len(rows) + 1):
            cost, initials, audit, turns = 0, "", "", []
            for i in range(len(rows) + 1):
                for letter in gaps[i]:
                    cost, initials, audit = cost + 2, initials + letter, audit + "I"
                    turns.append(ROLES[letter] + ":")
                if i == len(rows):
                    break
                edit, (_, role, text) = edits[i], rows[i]
                audit += edit[0]
                if edit == "D":
                    cost += 3
                    continue
                role = role if edit == "K" else ROLES[edit[1]]
                cost += (edit != "K") * 2 + (faults[i] == "truncated")
                initials += role[:1]
                turns.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(turns)
    return best


def expected(conv, rows):
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    numbers = {turn for turn, _, _ in rows} - {None}
    faults, roles = faults_of(rows), [role[:1] for _, role, _ in rows]
    cost, audit, repaired = cheapest(rows)
    return {
        "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(repaired.encode()).hexdigest(),
    }


def made_up(conversations, most):
    chance = random.Random(3)
    for conv in range(conversations):
        yield conv, [(chance.choice([None, *range(6)]), chance.choice(["user", "assistant", "system", "tool", None]),
                      chance.choice(["Yes.", "No!", "cut", " ", "", "Why? \n", f"x{conv}.", None]))
                     for _ in range(chance.randint(1, most))]


def test_repairs_equal_the_best_of_all_edits(spark):
    talks = dict(made_up(80, 4))
    talks[1000] = [(i, "user", f"{i}.") for i in range(4)]
    talks[1001] = [(1, "system", "a."), (1, "system", "b."), (9, "assistant", "c.")]
    turns = spark.createDataFrame([(conv, *row) for conv, rows in talks.items() for row in rows], TURNS)
    assert by_id(repair_report(turns), "conv_id") == {conv: expected(conv, rows) for conv, rows in talks.items()}


def test_open_turns_stay_few():
    """In a long conversation with scattered faults, edits are settled soon after they are read."""
    chance = random.Random(9)
    repair, given, most = Repair(), 0, 0
    for i in range(20_000):
        role = chance.choice(["user", "assistant", "tool"]) if i % 7 == 0 else ("user", "assistant")[i % 2]
        repair.read(role, chance.choice(["blank", "truncated"]) if i % 11 == 0 else None, ())
        given += sum(step.turn is not None for step in repair.settled())
        most = max(most, i + 1 - given)
    assert most <= 100


def test_one_speaker_throughout():
    """With one speaker only, the number of turns decides the first edits: nothing can be settled before."""
    for turns, audit in ((19_999, "KIK" + "RK" * 9_998 + "R"), (20_000, "KR" * 10_000)):
        repair = Repair()
        for _ in range(turns):
            repair.read("user", None, ())
        repair.finish()
        assert "".join(step.edit for step in repair.settled()) == audit


def test_edits_rebuild_the_conversation(spark):
    turns = spark.createDataFrame([(7, 0, "user", "Hi."), (7, 1, "user", "More."), (7, 2, "assistant", "")], TURNS)
    edits = repair_conversations(turns).collect()
    assert [(row.edit, row.role, row.text, row.fault) for row in edits] == [
        ("K", "user", "Hi.", None), ("R", "assistant", "More.", None), ("D", "", "", "blank")]


def test_long_conversation_odd_ids_and_empty_table(spark):
    pairs = spark.range(40_000).selectExpr(
        "'long' talk", "id turn", "if(id % 2 = 0, 'user', 'assistant') who", "concat(id, '.') said", "0 fault", "1 edit")
    odd = spark.createDataFrame([(None, 0, "user", "Hi.", 0, 1), (None, 1, "user", "Hi.", 0, 1)],
                                "talk string, turn long, who string, said string, fault int, edit int")
    names = {"turn_col": "turn", "role_col": "who", "text_col": "said"}
    found = by_id(repair_report(pairs.union(odd), "talk", **names), "talk")
    assert found["long"]["audit"] == "K" * 40_000 and found["long"]["cost"] == 0
    assert (found[None]["audit"], found[None]["duplicate"]) == ("KDI", 1)
    assert repair_report(pairs.limit(0), "talk", **names).collect() == []
