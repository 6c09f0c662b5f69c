"""Conversation repair against a search over all edits, one turn after the other."""

import random
import re
from hashlib import sha256

from riskframe.llm import chat_repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The least (cost, audit) and the roles it leads to, by trying every edit of every turn."""
    found = {"": (0, "")}  # roles so far: cost and audit; only roles that can still become sound are kept
    sound_start = lambda roles: re.fullmatch("s?(ua)*u?", roles)

    def widen(options):
        best = {}
        for roles, cost, audit in options:
            if sound_start(roles):
                # the future depends on the last role alone, but keep all roles to compare what comes out
                best[roles] = min(best.get(roles, (cost, audit)), (cost, audit))
        return best

    def inserted(found):
        for _ in range(2):
            found = widen([(r, *x) for r, x in found.items()] + [(r + i, c + 3, a + "I") for r, (c, a) in found.items() for i in "ua"])
        return found

    for role, fault in turns:
        found = inserted(found)
        options = [(r, c + 4, a + "D") for r, (c, a) in found.items()]
        if fault in ".t":
            extra = 3 * (fault == "t")
            options += [(r + role, c + extra, a + "K") for r, (c, a) in found.items()]
            options += [(r + i, c + 3 + extra, a + "R") for r, (c, a) in found.items() for i in "ua"]
        found = widen(options)
    return min((c, a, r) for r, (c, a) in inserted(found).items() if SOUND.fullmatch(r))


def test_parsing_finds_the_cheapest_edits():
    draw = random.Random(3)
    for _ in range(1500):
        turns = [(draw.choice("uuaas-"), draw.choice("....tbd")) for _ in range(draw.randint(0, 7))]
        codes = "".join(map("".join, turns))
        cut = 2 * draw.randint(0, len(turns))
        cells = [chat_repair.span_cell(part) for part in (codes[:cut], codes[cut:]) if part] or [chat_repair.INSERTED]
        cost, audit = chat_repair.cheapest_repair(cells)
        roles = "".join((role or turns[place][0])[0] for place, role, _ in chat_repair.repaired_roles(codes, audit))
        assert (cost, audit, roles) == cheapest(turns), turns


def by_hand(turns: list[tuple]) -> tuple:
    """The report and repaired text of one conversation."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, coded = set(), []
    for _, _, role, text in turns:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not stripped else "d" if (role, text) in seen else "." if stripped[-1] in ".!?" else "t"
        seen.add((role, text))
        coded.append((role[:1] if role[:1] in ("s", "u", "a") else "-", fault))
    numbers = [t for known, t, _, _ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, roles = [f for _, f in coded], [r for r, _ in coded]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, after = cheapest(coded)
    lines, place, at = [], 0, 0
    for edit in audit:
        if edit != "D":
            role, text = turns[place][2:] if edit != "I" else ("", "")
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[after[at]]}:{text}")
            at += 1
        place += edit != "I"
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_are_repaired_whole(spark):
    """Made-up turns with missing values, ties, unknown roles and repeated rows."""
    draw = random.Random(4)
    texts = ["Hi.", "Hi.", "Why?", "so", "", " \n", None, "é!\t", "a\nb."]
    rows = [(c if c else None, draw.choice([0, 1, 2, 3, 5, 2**40, None]), draw.choice(["user", "assistant", "system", "tool", None, ""]), draw.choice(texts), "x")
            for c in range(60) for _ in range(draw.randint(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(5)
    report, repaired = chat_repair.repair(turns)
    digests = {r["conv_id"]: r["sha256"] for r in chat_repair.digests(repaired).collect()}
    found = {r["conv_id"]: tuple(r)[1:] + (digests.get(r["conv_id"], sha256(b"").hexdigest()),) for r in report.collect()}
    assert found == {c: by_hand([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_a_very_long_conversation_is_parsed_in_blocks(spark):
    """Made-up turns of one conversation: every tenth answer is missing."""
    turns = spark.range(30_000).where("id % 20 != 19").selectExpr(
        "1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('text ', id, '.') as text")
    report, repaired = chat_repair.repair(turns)
    row = report.first()
    assert (row["gaps"], row["cost"], row["illegal"]) == (1499, 4500, 1499)
    assert row["audit"] == ("K" * 19 + "I") * 1500
    rows = repaired.orderBy("position").collect()
    assert [r["role"] for r in rows] == ["user", "assistant"] * 15_000
    assert [r["text"] for r in rows] == [f"text {i}." if i % 20 != 19 else "" for i in range(30_000)]
    want = sha256("\n".join(f"{r['role']}:{r['text']}" for r in rows).encode()).hexdigest()
    assert chat_repair.digests(repaired).first()["sha256"] == want


def test_no_turns_need_no_repair(spark):
    report, repaired = chat_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == chat_repair.digests(repaired).count() == 0
