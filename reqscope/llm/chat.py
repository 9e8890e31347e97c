"""Repair of chat conversations whose turns break the rules of a chat format.

Legal conversations may start with one system turn; then user and assistant
take turns, the user first.  Dynamic programming over these states finds the
cheapest mix of merging a turn into the one before, giving it another role, or
putting an empty turn before it.  Every turn is a small min-plus matrix from
state to state, so even a conversation that spans many tasks is solved from one
matrix per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import stage

STATES = ("", "system", "user", "assistant")  # the role of the turn before; "" at the start
_NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 1.0, 3.0, 2.0


def _actions() -> dict[str, list[tuple[int, int, float, str, tuple[str, ...]]]]:
    """For each role: (state before, state after, cost, action, roles of empty turns put before)."""
    table = {}
    for role in (*STATES[1:], "other"):
        rows = []
        for before, state in enumerate(STATES):
            for after, new in enumerate(STATES[1:], 1):
                price = 0.0 if new == role else RELABEL
                action = "keep" if new == role else "relabel"
                if new in _NEXT[state]:
                    rows.append((before, after, price, action, ()))
                else:
                    rows += [(before, after, price + INSERT, action, (gap,)) for gap in _NEXT[state] if new in _NEXT[gap]][:1]
                if new == state:
                    rows.append((before, after, price + MERGE, "merge", ()))
        table[role] = rows
    return table


ACTIONS = _actions()


def _step(role: str) -> np.ndarray:
    out = np.full((4, 4), np.inf)
    for before, after, cost, _, _ in ACTIONS[role]:
        out[before, after] = min(out[before, after], cost)
    return out


STEPS = {role: _step(role) for role in ACTIONS}


def chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product: the cheapest way through ``a`` and then ``b``."""
    return (a[:, :, None] + b[None]).min(1)


def repair(roles: list[str], start: int = 0, end: int | None = None) -> list[tuple[str, str, tuple[str, ...]]]:
    """(role, action, empty turns before) of each turn, the cheapest from state ``start`` (to ``end``)."""
    costs, back = np.full(4, np.inf), []
    costs[start] = 0.0
    for role in roles:
        new, how = np.full(4, np.inf), [None] * 4
        for action in ACTIONS[role]:
            total = costs[action[0]] + action[2]
            if total < new[action[1]]:
                new[action[1]], how[action[1]] = total, action
        costs = new
        back.append(how)
    state = int(costs.argmin()) if end is None else end
    out = []
    for how in reversed(back):
        before, after, _, action, gaps = how[state]
        out.append((STATES[after], action, gaps))
        state = before
    return out[::-1]


def render(role: str, action: str, gaps: tuple[str, ...], text: str) -> str:
    """One turn in the chat format: its header and text, or a line more of the turn it merges into.

    A turn ends where the next header begins, so turns can be rendered apart.
    In texts ``<|`` becomes ``<||``, so no text can pass for a header; the way
    back is to take one bar from each ``<||``.
    """
    text = text.replace("<|", "<||")
    empty = "".join(f"<|{gap}|>\n" for gap in gaps)
    return f"{empty}{'' if action == 'merge' else f'<|{role}|>' + chr(10)}{text}\n"


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of each conversation: conv_id, position, turn, role, action, inserted, rendered.

    ``rendered`` joined in the order of ``position`` is the conversation in
    chat format.  Turns are ordered by ``turn`` (nulls first), then role and
    text.  Role names count without case and outer blanks; null and unknown
    ones take any role at the cost of a new label.  Null text is an empty
    turn, and rows without conv_id are left out.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    role = F.lower(F.trim("role"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.when(role.isin(*STATES[1:]), role).otherwise("other").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv_id", "turn", "role", "text"]
    # Ranges of the order, so a long conversation is spread over several blocks.
    blocks = stage(rows.repartitionByRange(parts, *order).withColumn("block", F.spark_partition_id()), "chat-blocks")

    def summarize(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (block, conv), roles in part.groupby(["block", "conv_id"], sort=False)["role"]:
            total = np.where(np.eye(4) > 0, 0.0, np.inf)
            for r in roles:
                total = chain(total, STEPS[r])
            out.append((conv, block, len(roles), total.ravel().tolist()))
        return pd.DataFrame(out, columns=["conv_id", "block", "turns", "matrix"])

    def enter(pieces: pd.DataFrame) -> pd.DataFrame:
        """States at which the cheapest repair enters and leaves each block of one conversation."""
        pieces = pieces.sort_values("block")
        costs, back = np.where(np.arange(4) == 0, 0.0, np.inf), []
        for matrix in pieces["matrix"]:
            ways = costs[:, None] + np.reshape(matrix, (4, 4))
            back.append(ways.argmin(0))
            costs = ways.min(0)
        state, states = int(costs.argmin()), []
        for way in reversed(back):
            states.append((int(way[state]), state))
            state = int(way[state])
        first = pieces["turns"].cumsum() - pieces["turns"]
        starts, ends = zip(*states[::-1])
        return pd.DataFrame({"conv_id": pieces["conv_id"], "block": pieces["block"], "start": starts, "end": ends, "first": first})

    id_type = blocks.schema["conv_id"].dataType.simpleString()
    # Only conversations on the border of a block span several: a few rows for each block.
    spans = blocks.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select("conv_id")
    spanning = blocks.join(F.broadcast(spans), "conv_id").select("conv_id", "block", "turn", "role", "text")
    pieces = spanning.groupBy("block").applyInPandas(
        lambda part: summarize(part.sort_values(["conv_id", "turn", "role", "text"], na_position="first")),
        f"conv_id {id_type}, block int, turns long, matrix array<double>",
    )
    edges = pieces.groupBy("conv_id").applyInPandas(enter, f"conv_id {id_type}, block int, start int, end int, first long")
    joined = blocks.join(F.broadcast(edges), ["conv_id", "block"], "left")

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["conv_id", "turn", "role", "text"], na_position="first")
        out = []
        for conv, rows in part.groupby("conv_id", sort=False):
            inside = pd.notna(rows["start"].iloc[0])
            start, end = (int(rows["start"].iloc[0]), int(rows["end"].iloc[0])) if inside else (0, None)
            first = int(rows["first"].iloc[0]) if inside else 0
            for i, (turn, text, (role, action, gaps)) in enumerate(zip(rows["turn"], rows["text"], repair(rows["role"].tolist(), start, end))):
                rendered = render(role, action, gaps, text)
                out.append((conv, first + i, turn, role, action, list(gaps), rendered))
        return pd.DataFrame(out, columns=["conv_id", "position", "turn", "role", "action", "inserted", "rendered"])

    turn_type = blocks.schema["turn"].dataType.simpleString()
    return joined.groupBy("block").applyInPandas(
        solve, f"conv_id {id_type}, position long, turn {turn_type}, role string, action string, inserted array<string>, rendered string"
    )
