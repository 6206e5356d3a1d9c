"""Repairing chats whose turns are lost, doubled, cut short or given to the wrong role.

A sound chat is empty, or has an optional system turn and then user and assistant turns in
alternation. The cheapest edits that make a chat sound are found by dynamic programming
over its runs of equal turns: a kind of turn is a min-plus matrix of costs between the four
states of a chat, and a run of n such turns is its n-th power, put together from cached
binary powers. Chats pass through tasks as sorted streams, so that a very long one never
has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import batched, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written

#: States of a chat: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is inserted or given a new role.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of deleting, inserting, keeping and re-roling a turn, and of leaving one cut short.
DELETE, INSERT, KEEP, REROLE, CUT_SHORT = 2, 5, 0, 1, 5
SOUND_PAIRS = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _before(matrix: Matrix, costs: Vector) -> Vector:
    """Cost to the end from each state before a step, given those after it."""
    return tuple(min(x + y for x, y in zip(row, costs)) for row in matrix)


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn with this role initial, or None if it may not stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return FOLLOWING[state] if ROLES[FOLLOWING[state]][0] == initial else None


def _edits(kind: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits open to a turn, by letter: (letter, cost, next state).

    A kind is the role's initial and the fault: b(lank), d(uplicate), t(runcated) or -.
    """
    initial, fault = kind
    yield "D", DELETE, state
    if fault not in "bd":
        extra = CUT_SHORT if fault == "t" else 0
        if (kept := _kept(state, initial)) is not None:
            yield "K", KEEP + extra, kept
        yield "R", REROLE + extra, FOLLOWING[state]


def _matrix(costs: dict[tuple[int, int], float]) -> Matrix:
    return tuple(tuple(costs.get((i, j), inf) for j in range(4)) for i in range(4))


_ONE_INSERT = _matrix({(i, i): 0 for i in range(4)} | {(i, j): INSERT for i, j in enumerate(FOLLOWING)})
INSERTS = _times(_ONE_INSERT, _ONE_INSERT)
#: Cost to the end once all turns are used: only an empty chat or a last assistant turn will do.
AT_END = _before(INSERTS, (0, inf, inf, 0))


@cache
def _power(kind: str, exponent: int) -> Matrix:
    """Costs between states over 2 ** ``exponent`` turns of one kind, insertions included."""
    if exponent:
        return _times(_power(kind, exponent - 1), _power(kind, exponent - 1))
    turn: dict[tuple[int, int], float] = {}
    for state in range(4):
        for _, cost, after in _edits(kind, state):
            turn[state, after] = min(cost, turn.get((state, after), inf))
    return _times(INSERTS, _matrix(turn))


@lru_cache(100_000)
def _before_run(kind: str, count: int, costs: Vector) -> Vector:
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            costs = _before(_power(kind, exponent), costs)
    return costs


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a chat given as runs (kind, count).

    Letters: D(elete), I(nsert), K(eep) and R(erole); among equal costs, the first string
    in ASCII order.
    """
    costs = [AT_END]
    for kind, count in reversed(runs):
        costs.append(_before_run(kind, count, costs[-1]))
    total, state, letters = int(costs.pop()[START]), START, []
    for kind, count in runs:
        behind = costs.pop()
        for left in reversed(range(count)):
            after = _before_run(kind, left, behind)
            now = _before(_power(kind, 0), after)
            while True:
                best = [(letter, to) for letter, cost, to in _edits(kind, state) if cost + after[to] == now[state]]
                if now[state] == INSERT + now[FOLLOWING[state]]:
                    best.append(("I", FOLLOWING[state]))
                letter, state = min(best)
                letters.append(letter)
                if letter != "I":
                    break
    while AT_END[state]:
        letters.append("I")
        state = FOLLOWING[state]
    return total, "".join(letters)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1_000):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _streamed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with those of one chat together, in this order."""
    return rows.repartition("chat").sortWithinPartitions("chat", *order)


def _turns(turns: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    return turns.select(F.col(chat_col).alias("chat"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("spelling"))


def _reports(turns: DataFrame) -> DataFrame:
    """One row (chat, report) per chat."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    short = turns.select("chat", "turn", "role", "spelling", F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    copy = F.row_number().over(Window.partitionBy("chat", "role", "spelling").orderBy("turn"))
    marked = short.withColumn("copy", copy).withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    initial = F.left("role", F.lit(1))
    kinds = _streamed(marked, "turn", "role", "spelling", "copy").select("chat", "turn", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault").alias("kind"))
    schema = f"chat {turns.schema['chat'].dataType.simpleString()}, report struct<{REPORT.replace(' ', ':').replace(',:', ',')}>"
    report_names = [part.split()[0] for part in REPORT.split(", ")]
    report_type = pa.struct([(name, pa.string() if name == "audit" else pa.int64()) for name in report_names])

    def report(rows: Iterator[tuple]) -> dict[str, int | str]:
        runs: list[tuple[str, int]] = []
        found = dict.fromkeys("bdt-", 0)
        gaps = illegal = 0
        last_turn = before = None
        for kind, same in groupby(rows, itemgetter(2)):
            count = 0
            for _, turn, _ in same:
                gaps += max(0, turn - last_turn - 1) if last_turn is not None else 0
                last_turn = last_turn if turn is None else turn
                illegal += before is not None and before + kind[0] not in SOUND_PAIRS
                before = kind[0]
                count += 1
            found[kind[1]] += count
            runs.append((kind, count))
        return dict(zip(report_names, (gaps, found["b"], found["d"], found["t"], illegal, *cheapest_edits(runs))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            out = pa.schema([("chat", first.schema.field("chat").type), ("report", report_type)])
            rows = _rows(batch for part in ([first], batches) for batch in part)
            yield from _batches(((chat, report(own)) for chat, own in groupby(rows, itemgetter(0))), out)

    return kinds.mapInArrow(run, schema)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """(letter, role, text) of each edit of one chat: its report comes first, then its turns."""
    state = START
    for letter in next(rows)[1]["audit"]:
        role, text = next(rows)[2:] if letter != "I" else ("", "")
        if letter in "IR":
            role = ROLES[FOLLOWING[state]]
        if letter != "D":
            state = SYSTEM if role[:1] == "s" else FOLLOWING[state]
        yield letter, role, text


def _reports_and_turns(turns: DataFrame) -> DataFrame:
    """Rows (chat, report, role, text), each chat's report before its turns."""
    reports = written(_reports(turns), "chat_reports")
    both = turns.withColumn("is_turn", F.lit(True)).unionByName(reports.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    return _streamed(both, "is_turn", "turn", "role", "spelling").select("chat", "report", "role", "text")


def repair_turns(turns: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edited turns: chat id, ``step`` from 0, ``edit`` (its letter), ``role`` and ``text``.

    Deleted turns are among the rows, with edit D and their old role and text; leave them
    out to get the sound chats. See :func:`repair_report` for odd rows.
    """
    rows = _reports_and_turns(_turns(turns, chat_col, turn_col, role_col, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            out = pa.schema([("chat", first.schema.field("chat").type), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
            chats = groupby(_rows(batch for part in ([first], batches) for batch in part), itemgetter(0))
            yield from _batches(((chat, step, *edit) for chat, own in chats for step, edit in enumerate(_edited(own))), out)

    return rows.mapInArrow(run, f"chat {rows.schema['chat'].dataType.simpleString()}, step long, edit string, role string, text string").withColumnRenamed("chat", chat_col)


def repair_report(turns: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per chat: its faults, the cheapest repair and a digest of the repaired chat.

    ``gaps`` counts the turn numbers missing between the first and the last. Of its faults
    a turn counts the first: ``blank`` (only white space), ``duplicate`` (role and text
    stand earlier in the chat) or ``truncated`` (no full stop, question or exclamation mark
    at the end). ``illegal`` counts neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` are those of :func:`cheapest_edits`; blank and duplicate turns
    are always deleted. ``repaired_sha256`` is taken over the lines ``role:text``.

    Turns are ordered by number (nulls first), then role, then a hash of the text. A null
    role or text counts as empty, and turns without a chat id form one chat. An empty table
    gives no rows.
    """
    rows = _reports_and_turns(_turns(turns, chat_col, turn_col, role_col, text_col))

    def digest(rows: Iterator[tuple]) -> tuple[dict, str]:
        first = next(rows)
        sha, joint = hashlib.sha256(), ""
        for letter, role, text in _edited(part for rest in ([first], rows) for part in rest):
            if letter != "D":
                sha.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        return first[1], sha.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            out = pa.schema([first.schema.field("chat"), first.schema.field("report"), ("repaired_sha256", pa.string())])
            chats = groupby(_rows(batch for part in ([first], batches) for batch in part), itemgetter(0))
            yield from _batches(((chat, *digest(own)) for chat, own in chats), out)

    kept = rows.select("chat", "report").schema
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{types}, repaired_sha256 string").select(F.col("chat").alias(chat_col), "report.*", "repaired_sha256")
