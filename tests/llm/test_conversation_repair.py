"""Repaired conversations against a search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from strata.llm import conversation_repair
from strata.llm.conversation_repair import Conversation, repair_conversations

SCHEMA = "conv long, turn long, role string, text string, report int"
PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}


def sorted_turns(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        if not words:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least cost, then least edit string, of everything that leaves a sound conversation."""
    found = faults(turns)
    choices = []
    for fault in found:
        edits = "D" if fault in ("blank", "duplicate") else "DKR"
        choices.append([before + edit for before in ("", "I", "II") for edit in edits])
    results = []
    for way in product(*choices, ["", "I", "II"]):
        edits = "".join(way)
        lines, initials, cost, at = [], "", 0, 0
        for edit in edits:
            cost += PRICES[edit]
            if edit != "I":
                _, role, text = turns[at]
                cost += 3 if edit != "D" and found[at] == "truncated" else 0
                at += 1
            if edit == "D":
                continue
            if edit in "RI":
                role = "assistant" if initials.endswith("u") else "user"
                text = text if edit == "R" else ""
            initials += role[:1] or "-"
            lines.append(f"{role}:{text}")
        if re.fullmatch("(s?(ua)+)?", initials):
            results.append((cost, edits, "\n".join(lines)))
    return min(results)


CASES = [
    [(0, "user", "Hi."), (1, "assistant", "Hello.")],
    [(0, "system", "Be kind."), (1, "user", "Hi."), (3, "assistant", "Hel")],
    [(0, "assistant", "A."), (1, "assistant", "B."), (2, "user", "C."), (5, "user", "D.")],
    [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", " \n"), (2, "assistant", "Yes")],
    [(None, "system", "S."), (None, "system", "T."), (4, "user", "no end"), (9, "tool", "X.")],
    [(0, "user", ""), (1, "user", "")],
    [(0, "system", "Alone.")],
    [(0, "", "No role."), (1, "user", "Q?"), (2, "system", "S!"), (3, "assistant", "A.")],
    [(2, "user", "a"), (1, "user", "b"), (0, "user", "c"), (3, "user", "d")],
]


def reports(df):
    rows = repair_conversations(df, "conv", "turn", "role", "text").collect()
    turns = {}
    for row in rows:
        if row["report"] is None:
            turns.setdefault(row["conv"], []).append(row)
    return {row["conv"]: (row["report"], turns.get(row["conv"], [])) for row in rows if row["report"]}


def test_edits_match_a_full_search(spark):
    roles, texts = ["system", "user", "assistant", "other"], ["One.", "Two", " "]
    made = [
        [(n, roles[code // 3 ** n % 4], texts[(code >> n) % 3]) for n in range(4)]
        for code in range(0, 240, 3)
    ]
    cases = CASES + made
    rows = [(i, *turn, 1) for i, turns in enumerate(cases) for turn in turns]
    found = reports(spark.createDataFrame(rows[::-1], SCHEMA))
    assert len(found) == len(cases)
    for i, turns in enumerate(map(sorted_turns, cases)):
        report, repaired = found[i]
        cost, edits, text = cheapest(turns)
        assert (report["cost"], report["audit"]) == (cost, edits), turns
        assert report["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        lines = sorted((row["position"], f"{row['role']}:{row['text']}") for row in repaired)
        assert "\n".join(line for _, line in lines) == text
        for fault in ("blank", "duplicate", "truncated"):
            assert report[fault] == faults(turns).count(fault)
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert report["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_texts_and_notes_may_wait_on_disk(monkeypatch):
    def repaired():
        out = []
        for turns in map(sorted_turns, CASES):
            conversation = Conversation({})
            for turn, fault in zip(turns, faults(turns), strict=True):
                conversation.add(*turn, fault == "duplicate")
            out.append(list(conversation.close()))
        return out

    in_memory = repaired()
    monkeypatch.setattr(conversation_repair, "IN_MEMORY", 2)
    assert repaired() == in_memory


def test_missing_values_long_conversations_and_no_rows(spark):
    rows = [(None, None, None, None, 1), (None, 1, "user", "Q?", 1)]
    rows += [(7, n, "user" if n % 2 == 0 else "assistant", f"{n}.", 1) for n in range(30_000)]
    rows += [(8, 0, "user", "long " * 1_000_000 + ".", 1), (8, 1, "assistant", "Yes.", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = reports(df)
    assert found[None][0]["audit"] == "DKI"
    assert found[7][0]["audit"] == "K" * 30_000 and found[7][0]["cost"] == 0
    assert [row["position"] for row in found[7][1]] == list(range(30_000))
    assert found[8][0]["audit"] == "KK"
    assert reports(df.where("turn < 0")) == {}
