"""Chat repair against trying every edit, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from itertools import groupby

from tessera.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FAULT = {"": "b", "  \n": "b", "Good.": "-", "What? \t": "-", "and then": "t", "ends early,": "t"}


def _try_all_edits(kinds):
    """Cost and letters of the cheapest edits, from a search over every edit at every turn."""
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserted):
        options = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        if inserted < 4:
            options += [(5 + cost, "I" + rest) for role in allowed[last] if role != "s" for cost, rest in [best(i, role, inserted + 1)]]
        if i < len(kinds):
            role, fault = kinds[i]
            cost, rest = best(i + 1, last, 0)
            options.append((2 + cost, "D" + rest))
            extra = 5 * (fault == "t")
            for new in allowed[last] if fault not in "bd" else "":
                if new == role or new != "s":
                    cost, rest = best(i + 1, new, 0)
                    options.append((cost + extra + (new != role), ("K" if new == role else "R") + rest))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def test_runs_give_the_cheapest_edits_and_the_first_letters_among_equals():
    r = random.Random(1)
    for _ in range(600):
        kinds = tuple(r.choice("suua?") + r.choice("---tbd") for _ in range(r.randint(0, 9)))
        runs = [(kind, len(list(same))) for kind, same in groupby(kinds)]
        assert chat_repair.cheapest_edits(runs) == _try_all_edits(kinds), kinds


def test_a_long_run_costs_what_single_turns_cost():
    for kind in ("u-", "at", "s-", "?-", "ud"):
        cost, letters = chat_repair.cheapest_edits([("u-", 1), (kind, 301), ("a-", 1)])
        assert (cost, letters) == chat_repair.cheapest_edits([("u-", 1), *[(kind, 1)] * 301, ("a-", 1)])


def _expected(turns):
    """Report and repaired lines of one chat, in plain Python."""
    order = lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.md5((t[2] or "").encode()).hexdigest())
    turns, seen, kinds = sorted(turns, key=order), set(), []
    for _, role, text in turns:
        fault = FAULT[text or ""]
        fault = "d" if fault != "b" and (role or "", text) in seen else fault
        seen.add((role or "", text))
        kinds.append(((role or "?")[0], fault))
    cost, audit = _try_all_edits(tuple(role + fault for role, fault in kinds))
    numbers = [t for t, _, _ in turns if t is not None]
    lines, left, last = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)[1:]
        if letter in "IR":
            role = "assistant" if last == "u" else "user"
        if letter != "D":
            lines.append(f"{role or ''}:{text or ''}")
            last = role[0]
    faults = [fault for _, fault in kinds]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(kinds, kinds[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), lines


def test_reports_and_repaired_turns_equal_a_plain_search(spark):
    r = random.Random(2)
    chats = {i: [(r.choice([None, *range(8)]), r.choice(["user", "user", "assistant", "system", "tool", None]), r.choice([None, *FAULT])) for _ in range(r.randint(1, 8))] for i in range(80)}
    chats[None] = [(1, "user", "Good."), (2, "assistant", "Good.")]
    turns = spark.createDataFrame([(chat, *turn, "x") for chat, own in chats.items() for turn in own], SCHEMA)
    found = {row.conv_id: row for row in chat_repair.repair_report(turns).collect()}
    repaired = {}
    for row in sorted(chat_repair.repair_turns(turns).collect(), key=lambda row: row.step):
        repaired.setdefault(row.conv_id, []).extend([f"{row.role}:{row.text}"] if row.edit != "D" else [])
    assert found.keys() == chats.keys()
    for chat, own in chats.items():
        report, lines = _expected(own)
        assert tuple(found[chat])[1:] == (*report, hashlib.sha256("\n".join(lines).encode()).hexdigest()), own
        assert repaired[chat] == lines


def test_a_chat_that_spans_many_arrow_batches(spark):
    turns = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = chat_repair.repair_report(turns).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (0, 0, 0, "K" * 30_000)
    lines = "\n".join(f"{('user', 'assistant')[i % 2]}:{i}." for i in range(30_000))
    assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_no_turns_give_no_reports(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_repair.repair_report(none).count() == 0 and chat_repair.repair_turns(none).count() == 0
