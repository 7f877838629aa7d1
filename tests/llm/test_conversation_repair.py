"""Conversation repair against every possible list of edits. All turns here are made up for the tests."""

import hashlib
import random

import pytest

from cdrlens.llm import conversation_repair as repair


def fits(roles):
    rest = roles[1:] if roles[:1] == ["s"] else roles
    return not roles or bool(rest) and rest == ["u", "a"] * (len(rest) // 2)


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least cost, then first letters, over all edits with up to two turns put in at every place."""
    faults, best = faults_of(turns), None

    def extend(k, cost, edits, lines):
        nonlocal best
        for added in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
            now, so_far = lines + [f"{role}:" for role in added], cost + 5 * len(added)
            if best and so_far > best[0]:
                continue
            if k == len(turns):
                if fits([line[:1] for line in now]):
                    found = (so_far, edits + "I" * len(added), "\n".join(now))
                    best = min(best, found) if best else found
                continue
            role, text = turns[k]
            extend(k + 1, so_far + 2, edits + "I" * len(added) + "D", now)
            if faults[k] in (None, "truncated"):
                more = 5 if faults[k] else 0
                extend(k + 1, so_far + more, edits + "I" * len(added) + "K", now + [f"{role}:{text}"])
                for other in ("user", "assistant"):
                    extend(k + 1, so_far + more + 1, edits + "I" * len(added) + "R", now + [f"{other}:{text}"])

    extend(0, 0, "", [])
    return best


def made_up_conversations(seed, count):
    draw = random.Random(seed)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "so it", " \t", "", None, "É.\n"]
    rows = []
    for conversation in range(count):
        turn = draw.randint(-2, 3)
        for _ in range(draw.randint(1, 5)):
            turn += draw.choice([0, 1, 1, 1, 3])
            rows.append((conversation, draw.choice([turn, turn, turn, None]), draw.choice(roles), draw.choice(texts), "x"))
    return rows


FIELDS = "conv_id int, turn int, role string, text string, fault string"


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_are_the_cheapest(spark, seed):
    rows = made_up_conversations(seed, 120)
    found = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, FIELDS)).collect()}
    assert len(found) == 120
    for conversation, r in found.items():
        own = [(turn, role if role is not None else " ", text if text is not None else " ") for c, turn, role, text, _ in rows if c == conversation]
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        turns = [t[1:] for t in own]
        cost, edits, text = cheapest(turns)
        assert (r.cost, r.audit) == (cost, edits), turns
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        faults = faults_of(turns)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in own if t[0] is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_edited_turns_of_long_conversations(spark):
    """Long enough to leave the buffers, beside rows without a conversation and an empty table."""
    rows = [(7, k, "user" if k % 2 else "assistant", f"Line {k}.", "") for k in range(5001)] + [(None, 1, "user", "Hm.", "")] * 2
    turns = spark.createDataFrame(rows, FIELDS)
    edits = repair.repair_conversations(turns)
    left = repair.repaired_turns(edits).collect()
    assert [(r.turn, r.role) for r in left if r.conv_id == 7] == [(k, "user" if k % 2 else "assistant") for k in range(1, 5001)][: 5000]
    assert edits.where("conv_id is null").select("fault", "edit").collect() == [(None, "D"), ("duplicate", "D")]
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_small_buffers_change_nothing(monkeypatch):
    draw = random.Random(3)
    turns = [(draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "so it", "No."])) for _ in range(101)]

    def edits():
        path = repair.TurnPath()
        for k, (role, text) in enumerate(turns):
            fault = repair.turn_fault(text, repeated=False)
            path.add((k, fault, role, text), role, fault)
        return list(path.edited())

    plain = edits()
    for batch in (1, 2, 101):
        monkeypatch.setattr(repair, "BATCH_TURNS", batch)
        monkeypatch.setattr(repair, "BUFFER_BYTES", 10)
        assert edits() == plain
