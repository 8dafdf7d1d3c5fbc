"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

from speechlink.llm import conversations
from speechlink.llm.conversations import Repair, conversation_edits, conversation_reports

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, letters, roles) by trying every edit: each suffix from each state of the output."""
    @cache
    def best(k, state, inserts):
        # state: "" nothing yet, "s" system, "u" user, "a" assistant
        found = []
        if k == len(turns) and state in ("", "a"):
            found.append((0, "", ()))
        for role in "ua" if inserts else "":
            if (role == "u") == (state != "u"):
                c, a, out = best(k, role, inserts - 1)
                found.append((c + 3, "I" + a, ((role, ""), *out)))
        if k < len(turns):
            role, text, fault = turns[k]
            c, a, out = best(k + 1, state, 3)
            found.append((c + 4, "D" + a, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                for new in "sua":
                    fits = (new == "s" and state == "" and role == "s") or (new == "u" and state != "u") or (new == "a" and state == "u")
                    if fits:
                        c, a, out = best(k + 1, new, 3)
                        found.append((c + extra + (0 if new == role else 3), ("K" if new == role else "R") + a, ((new, text), *out)))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 3)


def test_repair_equals_a_search_over_all_edits():
    rng = random.Random(5)
    for _ in range(3000):
        turns = tuple((rng.choice("ssuuuaaax"), f"t{k}", rng.choice(["blank", "duplicate", "truncated", None, None, None])) for k in range(rng.randrange(10)))
        repair = Repair()
        edits = list(repair.edits((None, None, *t) for t in turns))
        cost, letters, out = cheapest(turns)
        assert (repair.cost, "".join(e[0] for e in edits)) == (cost, letters)
        assert [(role[:1], text) for letter, role, text in edits if letter != "D"] == list(out)
        assert SOUND.fullmatch("".join(role for role, _ in out))


def test_only_the_undecided_stretch_is_held():
    repair, done = Repair(), 0
    for k in range(5000):
        done += len(repair.add(("user", "assistant")[k % 2], f"turn {k}.", None))
        assert k + 1 - done <= 3


def test_long_ties_are_decided_like_whole_strings():
    """Turns of one role only leave two paths open to the very end."""
    for n in (7, 8):
        turns = tuple(("u", str(k), None) for k in range(n))
        repair = Repair()
        assert "".join(e[0] for e in repair.edits((None, None, *t) for t in turns)) == cheapest(turns)[1]


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "What is it?"), (1, 2, "assistant", "A test."), (1, 2, "assistant", "A test."), (1, 5, "user", "cut off"), (1, 6, "assistant", "Fine!"),
    (2, None, "user", " \t"), (2, None, None, "No role."), (3, 4, "assistant", None), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
]


def test_reports_and_edits_of_odd_rows(spark):
    turns = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id long, turn long, role string, text string, _fault int")
    found = {r.conv_id: r for r in conversation_reports(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 7, "KKKDKK")
    lines = ["system:Be kind.", "user:What is it?", "assistant:A test.", "user:cut off", "assistant:Fine!"]
    assert one.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert (found[2].blank, found[2].illegal, found[2].audit, found[2].gaps) == (1, 1, "DD", 0)
    assert (found[3].audit, found[3].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert found[None].audit == "KK"
    edits = sorted((r.step, r.edit, r.role, r.text) for r in conversation_edits(turns).filter("conv_id = 1").collect())
    assert [f"{role}:{text}" for _, edit, role, text in edits if edit != "D"] == lines
    assert conversation_reports(turns.limit(0)).collect() == []


def test_results_come_in_batches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "ROWS", 3)
    turns = spark.createDataFrame([(c, t, ("user", "assistant")[t % 2], f"{c} {t}.") for c in range(20) for t in range(4)], "conv_id long, turn long, role string, text string")
    assert {r.audit for r in conversation_reports(turns).collect()} == {"KKKK"}
    assert conversation_edits(turns).count() == 80
