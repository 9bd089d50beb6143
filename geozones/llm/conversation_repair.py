"""Mending the structure of damaged conversations with the cheapest edits.

A sound conversation has roles user, assistant, user, assistant and so on, after a system turn
or none.  The cheapest way to finish it from each of four states forms a short vector of costs,
and only few such vectors exist when the smallest cost is taken off.  So what any block of turns
does to any vector is looked up in a table made beforehand, and only block borders need their
vectors kept.  Each block is then expanded backward from the vector at its end, which tells for
every turn in it which edits keep the total least; among those the alphabet decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a turn with this role's initial, where it may stand.
_NEXT = {"s": {_START: _SYSTEM}, "u": dict.fromkeys((_START, _SYSTEM, _ASSISTANT), _USER), "a": {_USER: _ASSISTANT}, "": {}}
#: The state after a new turn whose role is chosen to fit.
_FITTED = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_DELETE, _INSERT, _REROLE, _TRUNCATED = 4, 3, 3, 3
#: Two symbols for each initial, whole and truncated, and one for turns that must go.
_INITIALS = ("s", "u", "a", "")
_MUST_GO = 2 * len(_INITIALS)
_SYMBOLS = _MUST_GO + 1
#: Turns per block.
BLOCK = 4
#: Costs of finishing where no turn is left, from each state.
_AT_END = (0, 2 * _INSERT, _INSERT, 0)

Costs = tuple[int, int, int, int]


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int, bool]]:
    """(initial, cost, next state, whether the turn is done with) of the edits possible at a turn."""
    yield "D", _DELETE, state, True
    yield "I", _INSERT, _FITTED[state], False
    if symbol != _MUST_GO:
        extra = _TRUNCATED * (symbol % 2)
        after = _NEXT[_INITIALS[symbol // 2]].get(state)
        if after is not None:
            yield "K", extra, after, True
        yield "R", _REROLE + extra, _FITTED[state], True


def _before(symbol: int, costs: Costs) -> Costs:
    """Least costs of finishing from each state before a turn, given those after it."""
    found = [min(cost + costs[to] for _, cost, to, done in _edits(symbol, state) if done) for state in range(4)]
    for _ in range(2):  # more inserted turns than this lead back to the same state
        found = [min(found[state], _INSERT + found[_FITTED[state]]) for state in range(4)]
    return tuple(found)


class BlockTables:
    """For every vector of costs and every block of turns: the vector before the block, and what it adds."""

    def __init__(self) -> None:
        self.vectors: list[Costs] = []
        number: dict[Costs, int] = {}

        def numbered(costs: Costs) -> tuple[int, int]:
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in number:
                number[costs] = len(self.vectors)
                self.vectors.append(costs)
            return number[costs], least

        self.at_end, _ = numbered(_AT_END)
        steps = []
        while len(steps) < len(self.vectors):
            steps.append([numbered(_before(symbol, self.vectors[len(steps)])) for symbol in range(_SYMBOLS)])
        step, added = np.moveaxis(np.array(steps), 2, 0)
        blocks = np.arange(_SYMBOLS**BLOCK)
        vector = np.repeat(np.arange(len(steps))[:, None], len(blocks), axis=1)
        total = np.zeros_like(vector)
        for k in range(BLOCK):  # the last turn of a block is the last digit of its number
            turn = blocks // _SYMBOLS**k % _SYMBOLS
            total += added[vector, turn]
            vector = step[vector, turn]
        self.before, self.added = vector.tolist(), total.tolist()

    @lru_cache(maxsize=1 << 18)
    def expand(self, turns: tuple[int, ...], after: int, state: int) -> tuple[str, int]:
        """The edits of one block and the state behind it: cheapest in all, then least in the alphabet."""
        costs = [self.vectors[after]]
        for symbol in reversed(turns):
            costs.append(_before(symbol, costs[-1]))
        costs.reverse()
        found, k = [], 0
        while k < len(turns):
            left = costs[k][state]
            options = ((edit, to, done) for edit, cost, to, done in _edits(turns[k], state) if cost + costs[k + done][to] == left)
            edit, state, done = min(options)
            found.append(edit)
            k += done
        return "".join(found), state


@lru_cache(maxsize=1)
def _tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Cost and edits of a conversation given as one symbol a turn.

    Edits are K for keep, D for delete, R for another role and I for an inserted empty turn.
    """
    tables = _tables()
    head = len(symbols) % BLOCK
    rows = symbols[head:].reshape(-1, BLOCK).astype(np.int64)
    numbers = (rows @ _SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
    vector, cost, after = tables.at_end, 0, np.empty(len(numbers), np.int16)
    for k in range(len(numbers) - 1, -1, -1):
        after[k] = vector
        cost += tables.added[vector][numbers[k]]
        vector = tables.before[vector][numbers[k]]
    edits, state = tables.expand(tuple(symbols[:head].tolist()), vector, _START)
    found, costs = [edits], tables.vectors[vector]
    for symbol in symbols[:head][::-1].tolist():
        costs = _before(symbol, costs)
    cost += costs[_START]
    for row, right in zip(rows, after.tolist()):
        edits, state = tables.expand(tuple(row.tolist()), right, state)
        found.append(edits)
    found.append("I" * {_SYSTEM: 2, _USER: 1}.get(state, 0))
    return cost, "".join(found)


#: What orders a conversation's turns: `turn`, null first, then role and text (by its beginning and digest).
_ORDER = ["_turn", "_role", "_head", "_key"]


def _in_order(turns: DataFrame) -> DataFrame:
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").alias("_turn"),
        F.coalesce("role", F.lit("")).alias("_role"),
        F.coalesce("text", F.lit("")).alias("_text"),
        F.left(F.coalesce("text", F.lit("")), F.lit(32)).alias("_head"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"),
        F.xxhash64(F.lit(1), F.coalesce("text", F.lit(""))).alias("_key2"),
    )


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per turn, in order within each conversation: its fault, symbol, and how it follows the turn before.

    `fault` is the first that holds of blank (nothing but white space), duplicate (role and text
    stood earlier in the conversation) and truncated (no full stop, exclamation or question mark at
    the end), else null.
    """
    ends_well = F.regexp_like("_text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    blank = ~F.regexp_like("_text", F.lit(r"[^\x20\x09-\x0D]"))
    marks = _in_order(turns).withColumns({"_blank": blank, "_cut": ~ends_well}).drop("_text").repartition("conv_id")
    copies = Window.partitionBy("conv_id", "_role", "_key", "_key2").orderBy("_turn")
    fault = F.when(F.col("_blank"), "blank").when(F.row_number().over(copies) > 1, "duplicate").when(F.col("_cut"), "truncated")
    marks = marks.withColumns({"fault": fault, "_initial": F.left("_role", F.lit(1))})
    order = Window.partitionBy("conv_id").orderBy(*_ORDER)
    before, turn_before = F.lag("_initial").over(order), F.lag("_turn").over(order)
    place = F.array_position(F.array(*[F.lit(i) for i in _INITIALS[:3]]), F.col("_initial")).cast("int")
    kind = F.when(place > 0, place - 1).otherwise(len(_INITIALS) - 1)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).otherwise(2 * kind + (F.col("fault").eqNullSafe("truncated")).cast("int"))
    return marks.select(
        "conv_id",
        F.col("_turn").alias("turn"),
        "fault",
        symbol.alias("symbol"),
        (F.row_number().over(order) == 1).alias("is_first"),
        (before.isNotNull() & ~F.concat(before, "_initial").isin("su", "ua", "au")).alias("is_illegal"),
        (F.col("_turn").isNotNull() & (turn_before.isNull() | (turn_before != F.col("_turn")))).alias("is_new_turn"),
    )


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; of its turns only the symbols are held."""
    conversation, parts = None, []

    def planned(done: list) -> pa.RecordBatch:
        ids, costs, edits = zip(*done) if done else ((), (), ())
        arrays = [pa.array(ids, id_type), pa.array(costs, pa.int64()), pa.array(edits, pa.string())]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "cost", "edits"])

    id_type = pa.int64()
    for batch in batches:
        id_type, done = batch.schema.field(0).type, []
        symbols = batch.column(1).to_numpy().astype(np.uint8)
        starts = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
        parts.append(symbols[: starts[0] if len(starts) else len(symbols)])
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(symbols)])):
            if conversation is not None:
                done.append((conversation, *cheapest_edits(np.concatenate(parts))))
            conversation, parts = batch.column(0)[int(a)].as_py(), [symbols[a:b]]
        yield planned(done)
    if conversation is not None:
        yield planned([(conversation, *cheapest_edits(np.concatenate(parts)))])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of `turns` (conv_id, turn, role, text): its faults and its cheapest repair.

    Output: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost, edits (see
    `cheapest_edits`).  Null roles and texts are empty; rows without a conv_id are left out.
    """
    faults = find_faults(turns)
    count = lambda condition: F.count(F.when(condition, 1))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("is_new_turn")), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("is_illegal")).alias("illegal"),
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    plans = faults.select("conv_id", "symbol", "is_first").mapInArrow(_plan, f"conv_id {kind}, cost long, edits string")
    return counts.join(plans, "conv_id")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits come first, then its turns."""
    conversation, edits, at, last, place = None, "", 0, "", 0
    id_type = pa.int64()
    for batch in batches:
        id_type, out = batch.schema.field(0).type, []
        for found, plan, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if plan is not None:
                out += _inserted(conversation, edits[at:], last, place)
                conversation, edits, at, last, place = found, plan, 0, "", 0
                continue
            while edits[at] == "I":
                last = _fitting(last)
                out.append((conversation, place, last, ""))
                at, place = at + 1, place + 1
            if edits[at] != "D":
                last = role if edits[at] == "K" else _fitting(last)
                out.append((conversation, place, last, text))
                place += 1
            at += 1
        yield _turn_rows(out, id_type)
    yield _turn_rows(_inserted(conversation, edits[at:], last, place), id_type)


def _fitting(last: str) -> str:
    return "assistant" if last[:1] == "u" else "user"


def _inserted(conversation, edits: str, last: str, place: int) -> list[tuple]:
    """New turns behind a conversation's last one."""
    out = []
    for k in range(len(edits)):
        last = _fitting(last)
        out.append((conversation, place + k, last, ""))
    return out


def _turn_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, places, roles, texts = zip(*rows) if rows else ((), (), (), ())
    arrays = [pa.array(ids, id_type), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "turn", "role", "text"])


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0 on), role, text.

    `plans` comes from `plan_repairs` of the same turns.  Each conversation's rows lie together and
    in order within a partition; its turns are streamed past its edits and never held.
    """
    ordered = _in_order(turns)
    rows = ordered.select("conv_id", F.lit(None).cast("string").alias("_edits"), *_ORDER, "_text")
    first = plans.select("conv_id", F.col("edits").alias("_edits"))
    rows = first.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("_edits").asc_nulls_last(), *_ORDER)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "_edits", "_role", "_text").mapInArrow(_apply, f"conv_id {kind}, turn long, role string, text string")
