r"""Mend the structure of conversations at the least cost.

Every turn becomes one symbol: its role's initial and its fault. A cut turns a
run of symbols into a transfer matrix: for each state before and after it, the
least cost and the cheapest edits. Matrices combine by a min-plus product, so a
run's matrix can be made from those of its parts.

Conversations repeat the same runs over and over. Re-Pair finds them: the pair
of neighbouring symbols that occurs most often becomes a rule with a symbol of
its own, until no pair repeats. Each rule's matrix is made once, from its two
halves, and serves all conversations of a batch. Edits are kept as ropes, pairs
of shorter ropes, and spelled out only for whole conversations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
#: States of a conversation by its last turn: none yet, system, user, assistant. It may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: What may come next: the state after a new user or assistant turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
RECAST, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
NEVER = (float("inf"), "")
#: A turn that must go, and turns by their role's initial; capitals are texts that break off, ``o`` is any other role.
GONE, KNOWN = "x", "sua"
ROPE_PIECE = 64

PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                  ("turns", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())])))])
PLAN_TYPE = "struct<cost: bigint, audit: string, turns: array<struct<source: int, role: string>>>"


def spell(rope: str | tuple) -> str:
    """The edits of a rope as one string."""
    pieces, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
        else:
            todo += part[1], part[0]
    return "".join(pieces)


def splice(a: str | tuple, b: str | tuple) -> str | tuple:
    short = isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= ROPE_PIECE
    return a + b if short else (a, b)


def cheaper(a: tuple, b: tuple) -> tuple:
    """The cheaper of two ways, or the one whose edits come first.

    Two equally dear ways through the same turns are never the beginning of one
    another, so what is added to both later can't change which comes first.
    """
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if a is b or spell(a[1]) <= spell(b[1]) else b


def combine(first: list, second: list) -> list:
    """Min-plus product of two transfer matrices."""
    out = []
    for row in first:
        for end in range(4):
            best = NEVER
            for (cost, edits), onward in zip(row, second, strict=True):
                more = onward[end]
                if cost + more[0] <= best[0] and cost + more[0] < NEVER[0]:
                    best = cheaper((cost + more[0], splice(edits, more[1])), best)
            out.append(best)
    return [out[i : i + 4] for i in range(0, 16, 4)]


def insertions() -> list:
    """Ways from state to state by new empty turns alone."""
    ways = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        at, n = state, 0
        while ways[state][at] is NEVER:
            ways[state][at] = (n * INSERT, "I" * n)
            at, n = NEXT[at], n + 1
    return ways


def transfer(symbol: str) -> list:
    """The matrix of one turn, with turns inserted before it."""
    ways = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        ways[state][state] = (DELETE, "D")
        if symbol != GONE:
            extra = CUT_OFF if symbol.isupper() else 0
            ways[state][NEXT[state]] = cheaper((RECAST + extra, "R"), ways[state][NEXT[state]])
            role = keeps(state, symbol)
            if role is not None:
                ways[state][role] = (extra, "K")
    return combine(insertions(), ways)


def keeps(state: int, symbol: str) -> int | None:
    """The state after the turn as it is, or None if it can't stand there."""
    role = KNOWN.find(symbol.lower()) + 1
    return role if role and (role == NEXT[state] or (state, role) == (START, SYSTEM)) else None


def find_rules(codes: np.ndarray, first_new: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: replace the most frequent pair of neighbours by a new symbol, over and over. Below 0 are separators.

    A rule costs a pass over all symbols, so it must take away at least a thousandth of them.
    """
    rules: list[tuple[int, int]] = []
    while len(codes) > 1:
        size = first_new + len(rules)
        pairs = np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1] * size + codes[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or counts.max() < max(2, len(codes) >> 10):
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        run = np.cumsum(np.diff(at, prepend=-2) > 1)  # in a run like aaa, every other place
        at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
        codes = codes.copy()
        codes[at] = size
        codes = np.delete(codes, at + 1)
        rules.append((int(pair) // size, int(pair) % size))
    return codes, rules


def follow(symbols: str, audit: str) -> list[dict]:
    """The repaired turns: the place of the source turn, null for a new one, and the role where it is another."""
    turns, at, state = [], 0, START
    for edit in audit:
        if edit == "K":
            state = keeps(state, symbols[at])
            turns.append({"source": at, "role": None})
        elif edit != "D":
            state = NEXT[state]
            turns.append({"source": None if edit == "I" else at, "role": ROLE[state]})
        at += edit != "I"
    return turns


def plan_repairs(sequences: list[str]) -> dict[str, dict]:
    """The cheapest repair of each distinct sequence of symbols."""
    letters = sorted(set("".join(sequences)))
    code = {letter: i for i, letter in enumerate(letters)}
    different = sorted(set(sequences))
    codes, rules = find_rules(np.array([c for s in different for c in [*map(code.get, s), -1]], np.int64), len(letters))
    matrices = [transfer(letter) for letter in letters]
    for a, b in rules:
        matrices.append(combine(matrices[a], matrices[b]))
    closing, plans = insertions(), {}
    for symbols, part in zip(different, np.split(codes, np.flatnonzero(codes < 0) + 1), strict=False):
        ways = [matrices[c] for c in part.tolist() if c >= 0] + [closing]
        while len(ways) > 1:  # neighbours first, so that ropes stay even
            ways = [combine(*ways[i : i + 2]) if i + 1 < len(ways) else ways[i] for i in range(0, len(ways), 2)]
        cost, edits = cheaper(*(ways[0][START][end] for end in ENDS))
        audit = spell(edits)
        plans[symbols] = {"cost": int(cost), "audit": audit, "turns": follow(symbols, audit)}
    return plans


def repair_plan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sequences = batch.to_pylist()
        plans = plan_repairs(sequences)
        yield pa.array([plans[s] for s in sequences], PLAN)


def fault(text: Column, copy: Column) -> Column:
    """A turn's first fault, or null: without words, said before, or broken off."""
    said = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return (F.when(said == "", "blank").when(copy > 1, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation in ``turns`` (``conv_id, turn, role, text``): its faults, and how to mend it for least.

    A mended conversation may start with a system turn and then alternates
    between user and assistant, who speaks last; or it is empty. Turns are kept,
    recast, deleted or inserted without text; see the costs above. Blank and
    repeated turns must go, and texts that break off cost more if they stay.

    Returns ``conv_id``; ``gaps``, the turn numbers that are missing between the
    first and the last; how many turns are ``blank``, ``duplicate`` or
    ``truncated`` by their first fault; ``illegal``, neighbours whose roles can't
    follow each other; ``cost``; ``audit``, the initials of the edits in order,
    the least of equally cheap ones; and ``repaired``, an array of role and text.

    Turns are ordered by ``turn``, nulls first, then role and text. Null roles
    and texts count as one space. Conversations that only ``ids`` names have no
    turns. Rows without ``conv_id`` form one conversation. Other columns are
    ignored. A conversation's texts must fit in memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role, text)
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.withColumn("copy", copy).withColumn("fault", fault(F.col("text"), F.col("copy")))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(*KNOWN), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter))
              .otherwise(letter))
    turn = F.when(F.col("role").isNotNull(), F.struct("turn", "role", "text", initial.alias("initial"), symbol.alias("symbol")))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        *[F.count_if(F.col("role").isNotNull() & (F.col("fault") == kind)).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1).alias("span"))
    numbers = F.array_distinct(F.array_compact(F.col("turns.turn")))
    initials = F.col("turns.initial")
    legal = lambda letter, i: F.concat(F.get("initials", i - 1), letter).isin("su", "ua", "au")
    planned = chats.select(
        "*", F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("bigint").alias("gaps"), initials.alias("initials"),
        F.arrow_udf(repair_plan, PLAN_TYPE)(F.array_join("turns.symbol", "")).alias("plan"))
    source = lambda t: F.get("turns", t["source"])
    mended = F.transform("plan.turns", lambda t: F.struct(
        F.coalesce(t["role"], source(t)["role"]).alias("role"), F.coalesce(source(t)["text"], F.lit("")).alias("text")))
    return planned.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter("initials", lambda a, i: (i > 0) & ~legal(a, i))).cast("bigint").alias("illegal"),
        "plan.cost", "plan.audit", mended.alias("repaired"))


def digest_repaired(repaired: DataFrame) -> DataFrame:
    """The same rows with a digest of the mended turns in place of their texts."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select("*", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")).drop("repaired")
