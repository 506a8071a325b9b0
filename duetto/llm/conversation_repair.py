"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and
assistant. Damaged ones (lost, blank, repeated or cut turns, wrong roles) are mended by
keeping, relabelling, deleting and inserting turns. The edits of a conversation form a
lattice: a node is (turns read, last role written), an edge one edit with its cost. Two
Dijkstra searches, from the start and from the end, meet in the middle; every crossing of
the least cost is finished, and the alphabetically least audit among them is taken.

Scale: the search sees one byte per turn, never a text. Texts are shuffled once and
stream past their conversation's audit, so a long conversation is never held whole. Its
audit, one letter per turn, is part of the result and has to fit in a row.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duetto.session import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a turn that stays although its text is cut off.
TRUNCATED_COST = 5

#: Initials of the roles, and what a turn's first fault is; a turn's code is initial + 4 * fault.
INITIALS = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LEGAL_NEIGHBOURS = {(0, 1), (1, 2), (2, 1)}

#: What was written last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
WRITTEN = (AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
NAMES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

FAR = 1 << 60
SHORT = 64
BATCH_BYTES = 4 << 20


def _next_role(state: int) -> int:
    """The turn that must be written next, apart from an optional system turn at the start."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _edits(code: int) -> list[tuple[str, int, int, int]]:
    """Every edit that reads a turn of this code: (initial of the edit, cost, state before, state after)."""
    initial, fault = code % 4, code // 4
    edits = [(DELETE, COSTS[DELETE], state, state) for state in range(4)]
    if fault in (BLANK, DUPLICATE):
        return edits
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for state in range(4):
        needed = _next_role(state)
        edits.append((REROLE, COSTS[REROLE] + extra, state, needed))
        if initial < len(INITIALS) and (WRITTEN[initial] == needed or (state, initial) == (NOTHING, 0)):
            edits.append((KEEP, COSTS[KEEP] + extra, state, WRITTEN[initial]))
    return edits


def _by_end(edits: list[tuple[str, int, int, int]], end: int) -> list[list[tuple[int, str, int]]]:
    """The edits that leave (end 2) or reach (end 3) each state, with the state at their other end."""
    return [[(e[1], e[0], e[5 - end]) for e in edits if e[end] == state] for state in range(4)]


READS = [(_by_end(_edits(code), 2), _by_end(_edits(code), 3)) for code in range(16)]
_INSERTS = [(INSERT, COSTS[INSERT], state, _next_role(state)) for state in range(4)]
INSERTS = (_by_end(_INSERTS, 2), _by_end(_INSERTS, 3))


def _steps(codes: bytes, node: int, side: int) -> Iterator[tuple[int, str, int]]:
    """Edges out of a node (side 0) or into it (side 1): (cost, initial of the edit, node at the other end)."""
    read, state = divmod(node, 4)
    for cost, edit, other in INSERTS[side][state]:
        yield cost, edit, 4 * read + other
    at = read if side == 0 else read - 1
    if 0 <= at < len(codes):
        to = 4 * (read + 1 if side == 0 else read - 1)
        for cost, edit, other in READS[codes[at]][side][state]:
            yield cost, edit, to + other


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Least cost of mending a conversation, and the least audit of that cost.

    codes holds one turn per byte. The audit has the initial of every edit in order.
    """
    size = 4 * (len(codes) + 1)
    ends = (size - 4 + NOTHING, size - 4 + AFTER_ASSISTANT)
    known = (array("q", [FAR]) * size, array("q", [FAR]) * size)
    settled = (bytearray(size), bytearray(size))
    heaps: tuple[list[int], list[int]] = ([], [])
    order = array("q")

    def reach(side: int, node: int, cost: int) -> None:
        if cost < known[side][node]:
            known[side][node] = cost
            # Of equal costs, the node nearest to the search's origin comes first, so that
            # free edits are followed in the direction of the search.
            heappush(heaps[side], cost * size + (size - 1 - node if side else node))

    reach(0, NOTHING, 0)
    for end in ends:
        reach(1, end, 0)
    best = FAR
    while heaps[0] and heaps[1] and heaps[0][0] // size + heaps[1][0] // size <= best:
        side = 0 if heaps[0][0] // size <= heaps[1][0] // size else 1
        cost, node = divmod(heappop(heaps[side]), size)
        node = size - 1 - node if side else node
        if settled[side][node]:
            continue
        settled[side][node] = 1
        if side == 0:
            order.append(node)
        best = min(best, cost + known[1 - side][node])
        for step, _, other in _steps(codes, node, side):
            reach(side, other, cost + step)
    for end in ends:
        settled[1][end] = 1

    # A node of the forward half counts if its cheapest edits lead to a crossing of least cost.
    leads = bytearray(size)

    def on_the_way(cost: int, node: int) -> bool:
        if settled[1][node] and cost + known[1][node] == best:
            return True
        return bool(leads[node]) and cost == known[0][node]

    for node in reversed(order):
        cost = known[0][node]
        leads[node] = any(on_the_way(cost + step, other) for step, _, other in _steps(codes, node, 0))

    audit, cost, node = [], 0, NOTHING
    while not (cost == best and node in ends):
        ways = ((edit, step, other) for step, edit, other in _steps(codes, node, 0) if on_the_way(cost + step, other))
        edit, step, node = min(ways)
        cost += step
        audit.append(edit)
    return best, "".join(audit)


_short_repair = lru_cache(1 << 16)(cheapest_repair)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _report(rows: Iterator[tuple]) -> tuple:
    """What is wrong with one conversation, and its cheapest repair, from (conversation, turn, code) in order."""
    codes, first, last, distinct = bytearray(), None, None, 0
    for _, turn, code in rows:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    codes = bytes(codes)
    faults = [sum(codes.count(initial + 4 * fault) for initial in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    illegal = sum((a % 4, b % 4) not in LEGAL_NEIGHBOURS for a, b in zip(codes, codes[1:], strict=False))
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *faults, illegal, *(_short_repair if len(codes) <= SHORT else cheapest_repair)(codes)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 100 + (len(row[text_at]) if text_at is not None else 0)
        if weight >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _cleaned(turns: DataFrame) -> DataFrame:
    """The four columns of turns, and a digest of the text by which turns are told apart."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))


def _coded(turns: DataFrame) -> DataFrame:
    """One narrow row per turn: (conv_id, turn, role, digest, code)."""
    visible = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.select("conv_id", "turn", "role", "digest", visible.alias("visible"), ended.alias("ended"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("visible"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("ended"), TRUNCATED)
        .otherwise(SOUND)
    )
    place = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    initial = F.when((F.col("role") != "") & (place > 0), place - 1).otherwise(len(INITIALS))
    return rows.select("conv_id", "turn", "role", "digest", (initial + 4 * fault).cast("int").alias("code"))


def structure_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of turns (conv_id, turn, role, text), and its cheapest repair.

    Returns conv_id; gaps (numbers missing between the first and the last turn); how many
    turns are blank, duplicate (role and text came earlier) or truncated (no final
    punctuation), each by its first fault; illegal (neighbours whose roles cannot follow
    each other); cost; and audit, the initials of the edits: Keep, Rerole, Delete, Insert.

    Turns are read by number, those without one first; turns with one number by role, then
    by a digest of their text. A null role or text counts as one space. Rows with a null
    conv_id form one conversation. Other columns are ignored; an empty table gives an empty
    result.
    """
    field = turns.schema["conv_id"]
    schema = T.StructType([field, *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = pa.schema([first.schema.field(0), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
        rows = _rows(batch for part in ([first], batches) for batch in part)
        found = ((conv, *_report(own)) for conv, own in groupby(rows, itemgetter(0)))
        yield from _batches(found, names, text_at=len(names) - 1)

    ordered = _coded(_cleaned(turns)).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "code")
    return ordered.select("conv_id", "turn", "code").mapInArrow(reports, schema)


def _mend(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One conversation's mended turns, from its audit and then its turns in order."""
    conv, audit, _, _ = next(rows)
    written = NOTHING
    for position, edit in enumerate(e for e in _applied(audit, rows) if e is not None):
        role, text = edit
        if role is None:
            written = _next_role(written)
            role = NAMES[written]
        else:
            written = WRITTEN[INITIALS.index(role[0])]
        yield conv, position, role, text


def _applied(audit: str, rows: Iterator[tuple]) -> Iterator[tuple | None]:
    """(role, text) of every turn written; a role of None is the one that must follow."""
    for edit in audit:
        if edit == INSERT:
            yield None, ""
            continue
        _, _, role, text = next(rows)
        yield None if edit == DELETE else (None if edit == REROLE else role, text)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The mended conversations: (conv_id, position, role, text), position counted from 0.

    reports is what structure_reports says of the same turns. A conversation's rows follow
    each other in order within one partition. One of which nothing is left has no rows.
    """
    field = turns.schema["conv_id"]
    schema = T.StructType([field]).add("position", "long").add("role", "string").add("text", "string")
    texts = _cleaned(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = reports.select("conv_id", "audit")
    ordered = texts.unionByName(audits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest"
    )

    def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        text = first.schema.field(3).type
        names = pa.schema([first.schema.field(0), ("position", pa.int64()), ("role", text), ("text", text)])
        rows = _rows(batch for part in ([first], batches) for batch in part)
        turns_left = (turn for _, own in groupby(rows, itemgetter(0)) for turn in _mend(own))
        yield from _batches(turns_left, names, text_at=3)

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(mended, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of repaired_turns' result: lines of role:text, joined by newlines."""
    schema = T.StructType([repaired.schema["conv_id"]]).add("repaired_sha256", "string")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = pa.schema([first.schema.field(0), ("repaired_sha256", pa.string())])
        rows = _rows(batch for part in ([first], batches) for batch in part)
        yield from _batches(((conv, _digest(own)) for conv, own in groupby(rows, itemgetter(0))), names)

    return repaired.mapInArrow(digests, schema)


def _digest(rows: Iterator[tuple]) -> str:
    digest = hashlib.sha256()
    for _, position, role, text in rows:
        digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    return digest.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """structure_reports of turns with a digest of each mended conversation (repaired_sha256)."""
    reports = saved(structure_reports(turns), "conversation-reports")
    digests = conversation_digests(repaired_turns(turns, reports)).withColumnRenamed("conv_id", "of")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return reports.join(digests, reports.conv_id.eqNullSafe(digests.of), "left").select(*reports.columns, digest)
