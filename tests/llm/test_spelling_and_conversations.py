"""Spelling variants and conversation repair against brute force; words and chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter

import pytest

from tablewright.llm.conversations import repair, repair_conversations
from tablewright.llm.spelling import close_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


@pytest.mark.parametrize("block", [3, 100])
def test_close_words_match_all_pairs(spark, block):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(2, 7))) for _ in range(300)}
    words |= {"common" + "".join(rng.choice("abcd") for _ in range(6)) for _ in range(150)}
    words |= {"x" * 3_000, "x" * 2_999 + "y", "x" * 3_001}
    got = Counter(tuple(sorted(r)) for r in close_words(spark.createDataFrame([(w,) for w in words], "word string"), block).collect())
    assert got == Counter((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_variants_follow_frequent_forms(spark):
    counts = {"colours": 200, "colors": 40, "colorz": 8, "colons": 39, "rivers": 6, "river": 90, "Übers": 9, "überaus": 5, "ÜBERAUS": 5}
    texts = [" ".join(f"{word.upper() if i % 2 else word}," for word in counts if i < counts[word]) for i in range(200)]
    rows = [(t, "a", 1, "r") for t in [*texts, None, "", "…", "rivers"]]
    docs = spark.createDataFrame(rows, "text string, word string, n int, root string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    found = Counter(
        "".join(c.lower() if c.isascii() else c for c in run) for t, *_ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    words = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert form == {"colors": "colours", "colorz": "colors"} and got["colorz"][1] == "colours"
    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling_variants(docs.limit(0)).count() == 0


def cheapest(said: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """The first of all cheapest repairs by trying every edit in order of cost and letters."""
    seen, kinds = set(), []
    for role, text in said:
        words = text.strip(" \t\n\v\f\r")
        kinds.append("drop" if not words or (role, text) in seen else "" if words[-1] in ".!?" else "short")
        seen.add((role, text))
    may = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, out = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(said) and last in ("", "a"):
            return cost, audit, out
        moves = [("I", 3, k, role, "") for role in ("user", "assistant")]
        if k < len(said):
            role, text = said[k]
            heapq.heappush(heap, (cost + 4, audit + "D", k + 1, last, out))
            if kinds[k] != "drop":
                extra = 3 if kinds[k] else 0
                moves += [("K", extra, k + 1, role, text)] + [("R", 3 + extra, k + 1, r, text) for r in ("user", "assistant")]
        for letter, price, at, role, text in moves:
            if role[:1] and role[:1] in may[last]:
                heapq.heappush(heap, (cost + price, audit + letter, at, role[0], out + ((role, text),)))


def test_repairs_match_a_search_over_all_edits():
    rng = random.Random(4)
    for _ in range(400):
        said = [
            (rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No", "Why?", " ", "", "Go on!\n", "1.", "2.", "3.", "4."]))
            for _ in range(rng.randint(0, 9))
        ]
        done = repair([{"turn": i, "role": r, "text": t} for i, (r, t) in enumerate(said)])
        assert (done["cost"], done["audit"], tuple((m["role"], m["text"]) for m in done["repaired"])) == cheapest(said)


def test_conversation_table(spark):
    schema = "conv_id long, turn long, role string, text string, turns string, cost string"
    rows = [
        (1, 0, "user", "Hello there."), (1, 3, "assistant", "Good day!"), (1, 3, "assistant", "Good day!"),
        (2, None, "system", "Be brief."), (2, 1, "user", "And then"),
        (None, None, None, None), (None, 5, "user", "Lost?"),
    ]
    rows += [(3, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(20_001)]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(4)
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    facts = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"])
    assert facts(got[1]) == (2, 0, 1, 0, 1, 4) and got[1]["audit"] == "KKD"
    assert facts(got[2]) == (0, 0, 0, 1, 0, 6) and got[2]["audit"] == "KKI"
    assert facts(got[None]) == (0, 1, 0, 0, 1, 7) and got[None]["audit"] == "DKI"
    assert [m["role"] for m in got[None]["repaired"]] == ["user", "assistant"]
    assert facts(got[3]) == (0, 0, 0, 0, 0, 3) and got[3]["audit"] == "K" * 20_001 + "I"
    assert repair_conversations(turns.limit(0)).count() == 0


def test_order_of_turns_is_by_number_then_role_and_text(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "assistant", "B."), (1, 1, "user", "A."), (1, None, "system", "S.")]
    for _ in range(3):
        random.shuffle(rows)
        (row,) = repair_conversations(spark.createDataFrame(rows, schema)).collect()
        assert (row["audit"], [m["text"] for m in row["repaired"]]) == ("KKK", ["S.", "A.", "B."])
