"""Repair the structure of conversations with as few edits as possible.

A sound conversation is a system turn, or none, and then pairs of a user and an assistant
turn. Blank and repeated turns have to go, and other turns may change their role or be
deleted, and empty ones be inserted, each at a cost. The cheapest edits are found in two steps:

1. A cost table says for each place in the conversation, and each kind of turn before it, how
   much the rest costs at least. Edits that keep to it are optimal.
2. Of equally cheap repairs the one whose audit, the initials of its edits, comes first in
   the alphabet is taken. Places are ranked by the first 1, 2, 4, 8 ... initials of their
   least audits, with a pointer to where those edits lead. Doubling a pointer doubles the
   length, so long conversations take few steps, and all those of a batch are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wayfarer.llm.common import materialize, number_rows

#: What edits cost; a turn that breaks off costs ``CUT_OFF`` more unless it is deleted.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: Turns whose costs are held at once. Longer conversations are worked through in windows.
WINDOW = 20_000
EDITS = " DIKR"
ROLES = ("", "system", "user", "assistant")
_SYSTEM, _USER, _ASSISTANT = 1, 2, 3
#: By the kind of turn before (none, system, user, assistant): the kind that must follow.
_FOLLOWS = np.array([_USER, _USER, _ASSISTANT, _USER])
_NEVER = 1 << 40


def turn_code(role: Column, gone: Column, cut_off: Column) -> Column:
    """A turn as one character: its kind by the role's initial, plus 4 if it must go and 8 if it breaks off."""
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(0)
    return F.char(kind + gone.cast("int") * 4 + cut_off.cast("int") * 8 + 64)


def cheapest(codes: np.ndarray, end: list[int]) -> np.ndarray:
    """The least cost from before each turn, and after the last, to the end, by the kind of turn before.

    ``end`` holds the costs after the last turn without any insertion there.
    """
    def inserted(none: int, system: int, user: int, assistant: int) -> tuple[int, int, int, int]:
        user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
        return min(none, INSERT + user), min(system, INSERT + user), user, assistant

    costs = [inserted(*end)]
    for code in codes[::-1].tolist():
        none, system, user, assistant = costs[-1]
        best = [DELETE + none, DELETE + system, DELETE + user, DELETE + assistant]
        if not code & 4:
            more = CUT_OFF if code & 8 else 0
            to_user = more + user + (0 if code & 3 == _USER else REROLE)
            to_assistant = more + assistant + (0 if code & 3 == _ASSISTANT else REROLE)
            best = [min(best[0], to_user), min(best[1], to_user), min(best[2], to_assistant), min(best[3], to_user)]
            if code & 3 == _SYSTEM:
                best[0] = min(best[0], more + system)
        costs.append(inserted(*best))
    return np.array(costs[::-1], np.int64)


def optimal_edits(codes: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place and kind before it: the first optimal edit in the alphabet, and the place it leads to.

    Place ``i`` with kind ``k`` before it has number ``4 * i + k``. Every edit leads to one
    place only. Places without an edit, at the end, lead to themselves.
    """
    kinds, later = np.arange(4), np.vstack([costs[1:], np.full((1, 4), _NEVER)])
    code = np.append(codes, 4)[:, None]
    stays = np.arange(len(costs))[:, None] * 4
    usual = np.broadcast_to(_FOLLOWS, costs.shape)
    opens = (kinds == 0) & (code & 3 == _SYSTEM)
    kept = np.where(opens, _SYSTEM, usual)
    more = np.where(code & 4, _NEVER, np.where(code & 8, CUT_OFF, 0))
    edit, leads = np.zeros(costs.shape, np.int64), np.broadcast_to(stays + kinds, costs.shape).copy()
    for initial, cost, target in (  # the first in the alphabet is set last
            ("R", REROLE + more + later[:, _FOLLOWS], stays + 4 + usual),
            ("K", np.where(opens | (code & 3 == usual), more, _NEVER) + np.take_along_axis(later, kept, 1), stays + 4 + kept),
            ("I", INSERT + costs[:, _FOLLOWS], stays + usual),
            ("D", DELETE + later, stays + 4 + kinds)):
        best = (cost == costs) & (costs < _NEVER)
        edit[best], leads[best] = EDITS.index(initial), target[best]
    return edit.ravel(), leads.ravel()


def least_audits(edit: np.ndarray, leads: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The least audit from each start, and the place where it ends.

    Starts with equal ranks have equal audits, so each different one is spelled out once.
    """
    rank, pointers = edit, [leads]
    while (after := rank[pointers[-1]]).any():  # some audits are longer than what the ranks cover
        # Ranks cover as many edits as the last pointer skips, so the pair covers twice as many.
        # The end stays at rank 0.
        rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    spelled, initials = np.empty(len(first), object), np.frombuffer(EDITS.encode(), "S1")
    steps = np.array([edit[pointer[starts[first]]] == 0 for pointer in pointers]).argmax(0)
    for doubled in np.unique(steps):  # audits of about the same length
        chosen = np.flatnonzero(steps == doubled)
        path = starts[first[chosen]][:, None]
        for pointer in reversed(pointers[:doubled + 1]):  # fill in the places half way between those known
            path = np.stack([path, pointer[path]], 2).reshape(len(path), -1)
        spelled[chosen] = [initials[edit[row]].tobytes().decode().rstrip() for row in path]
    return spelled[same].tolist(), pointers[-1][starts]


def audits(conversations: list[np.ndarray]) -> list[tuple[str, int]]:
    """The audit and the cost of every conversation, given by the codes of its turns."""
    windows, totals = [], []
    for number, codes in enumerate(conversations):
        end, own = [0, _NEVER, _NEVER, 0], []
        for start in reversed(range(0, len(codes) or 1, WINDOW)):
            own.append((number, codes[start:start + WINDOW], end))
            end = cheapest(own[-1][1], end)[0].tolist()
        totals.append(end[0])
        windows += reversed(own)
    found, last, kind = [[] for _ in conversations], None, 0
    while windows:
        size, taken = 0, 0
        while taken < len(windows) and size < WINDOW:
            size += len(windows[taken][1]) + 1
            taken += 1
        batch, windows = windows[:taken], windows[taken:]
        edits, leads, base = [], [], 0
        for _, codes, end in batch:
            edit, to = optimal_edits(codes, cheapest(codes, end))
            if end[_USER] < _NEVER:  # more turns follow, and their window has what is inserted before them
                edit[-4:], to[-4:] = 0, np.arange(len(to) - 4, len(to))
            edits.append(edit)
            leads.append(to + base)
            base += len(edit)
        sizes = np.array([len(edit) for edit in edits])
        starts = (np.cumsum(sizes) - sizes)[:, None] + np.arange(4)
        spelled, ends = least_audits(np.concatenate(edits), np.concatenate(leads), starts.ravel())
        for i, (number, _, _) in enumerate(batch):
            at = 4 * i + (kind if number == last else 0)
            found[number].append(spelled[at])
            last, kind = number, int(ends[at] % 4)
    return [("".join(parts), total) for parts, total in zip(found, totals, strict=True)]


def order_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and a ``number`` that rises through each conversation.

    Turns without a number come first; those with equal ones are ordered by role and text.
    A null role or text counts as empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return materialize(number_rows(rows, ["conv_id", "turn", "role", "text"], "number"), "ordered-turns")


def _first_of_each(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """The numbers of the rows that come first with their keys. Hot keys are reduced before the shuffle."""
    return rows.groupBy(*keys).agg(F.min("number").alias("number")).select("number", F.lit(True).alias(flag))


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """The faults of every conversation, and its cheapest repair as an audit.

    Takes what ``order_turns`` returns. A turn is ``blank``, else a ``duplicate`` of an earlier
    turn's role and text, else ``truncated`` if it ends without ``.``, ``!`` or ``?``; ``illegal``
    counts neighbours whose roles don't follow each other, and ``gaps`` the turn numbers that
    are missing between the first and the last. Texts stay where they are: only a character
    for every turn is gathered per conversation, as many as its audit has.
    """
    ended = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    facts = ordered.select("conv_id", "turn", "role", "number", F.unhex(F.sha2("text", 256)).alias("hash"),
                           (ended == "").alias("blank"), (~ended.rlike(r"[.!?]\z")).alias("open"))
    marked = (facts.join(_first_of_each(facts, ["conv_id", "role", "hash"], "new_text"), "number", "left")
              .join(_first_of_each(facts.where("turn is not null"), ["conv_id", "turn"], "new_turn"), "number", "left"))
    repeats = F.col("new_text").isNull() & ~F.col("blank")
    cut_off = F.col("open") & ~F.col("blank") & ~repeats
    joined = lambda order, text: F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(order, text))), lambda turn: turn[text]), "")
    pieces = marked.select("*", repeats.alias("repeats"), cut_off.alias("cut_off"),
                           turn_code(F.col("role"), F.col("blank") | repeats, cut_off).alias("code"),
                           F.expr("number div 4096").alias("piece")).groupBy("conv_id", "piece").agg(
        joined("number", "code").alias("codes"), F.count_if("blank").alias("blank"),
        F.count_if("repeats").alias("duplicate"), F.count_if("cut_off").alias("truncated"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new_turn").alias("turns"))
    whole = pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], joined("piece", "codes").alias("codes"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(text.encode(), np.uint8).astype(np.int64) - 64 for text in batch.column("codes").to_pylist()]
            illegal = [int((((kinds[:-1] == 0) | (_FOLLOWS[kinds[:-1]] != kinds[1:]))).sum()) for kinds in (c & 3 for c in codes)]
            texts, costs = zip(*audits(codes), strict=True) if codes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(texts, pa.string())],
                [*batch.schema.names[:-1], "illegal", "cost", "audit"])

    done = whole.drop("codes").withColumns({"illegal": F.lit(0).cast("long"), "cost": F.lit(0).cast("long"), "audit": F.lit("")})
    return whole.mapInArrow(solve, done.schema)


def repair_turns(ordered: DataFrame, audited: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text``, in order within each partition.

    Every turn passes once through the task of its conversation and none is kept, so a long
    conversation takes time but no memory.
    """
    instructions = audited.select("conv_id", F.lit(-1).cast("long").alias("number"), F.lit("").alias("role"),
                                  F.col("audit").alias("text"))
    rows = (instructions.unionByName(ordered.select("conv_id", "number", "role", "text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "number"))
    schema = ordered.select("conv_id", F.lit(0).cast("long").alias("position"), "role", "text").schema

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, kind, position = None, "", 0, 0, 0
        for batch in batches:
            columns = [], [], [], []
            types = batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()

            def put(role: str, text: str) -> None:
                nonlocal kind, position
                kind = _SYSTEM if not kind and role[:1] == "s" else int(_FOLLOWS[kind])
                for column, value in zip(columns, (conversation, position, role, text), strict=True):
                    column.append(value)
                position += 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    put(ROLES[_FOLLOWS[kind]], "")
                    at += 1

            for conv_id, number, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if number < 0:
                    conversation, audit, at, kind, position = conv_id, text, 0, 0, 0
                else:
                    if audit[at] == "K":
                        put(role, text)
                    elif audit[at] == "R":
                        put(ROLES[_FOLLOWS[kind]], text)
                    at += 1
                insert()
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, of) for column, of in zip(columns, types, strict=True)],
                ["conv_id", "position", "role", "text"])

    return rows.mapInArrow(edit, schema)


def hash_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a hash of the lines ``role:text`` of each conversation that has any.

    Takes what ``repair_turns`` returns, whose partitions hold whole conversations in order.
    """
    key = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversation, running = None, None, None
        for batch in batches:
            kind, ids, hashes = batch.column("conv_id").type, [], []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if position == 0:
                    if running:
                        ids.append(conversation)
                        hashes.append(running.hexdigest())
                    conversation, running = conv_id, sha256()
                running.update(f"{'\n' if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([running.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {key}, repaired_sha256 string")


def summarize_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a hash of the repaired turns.

    ``conversations`` may list the ``conv_id`` of all that should be there; those without turns
    get zeros, an empty audit and the hash of nothing. A null ``conv_id`` is a conversation like
    any other, repeated rows are duplicates, other columns are ignored and no rows give none.
    """
    ordered = order_turns(turns)
    audited = materialize(audit_conversations(ordered), "audits")
    hashes = hash_conversations(repair_turns(ordered, audited)).withColumnRenamed("conv_id", "_id")
    listed = (turns if conversations is None else conversations).select(F.col("conv_id").alias("_listed")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (listed.join(audited, F.col("_listed").eqNullSafe(F.col("conv_id")), "left")
            .join(hashes, F.col("_listed").eqNullSafe(F.col("_id")), "left")
            .select(F.col("_listed").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
