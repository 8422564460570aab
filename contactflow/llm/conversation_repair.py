"""Repair of conversation structure at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn, none blank, repeated or cut off. Each turn is kept (K), given
the other role (R) or deleted (D), and empty turns may be inserted (I). The
cheapest edits are found by depth-first branch and bound. Long conversations
are solved in pieces, each for every state that it may begin and end in, and
the pieces are then chained, so no task or process holds a whole conversation.

Odd input: a null role or text counts as one space, so such a turn is edited
away; turns without a number come first, those without a conversation are left
out; repeated rows are repeated turns; other columns are ignored; an empty
table gives no rows. Texts are read whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.scratch import saved

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; the last is that of leaving a turn that was cut off
PIECE = 128  # turns solved at once

BLANKS = " \t\n\x0b\x0c\r"
SOUND, FORCED, OPEN = 0, 1, 2  # a turn that may stay, one that must go, one that was cut off

# What the conversation so far asks for: anything, the first user turn, an assistant turn, or another pair.
START, LED, ASKED, ANSWERED = range(4)
WANTED = {START: "user", LED: "user", ASKED: "assistant", ANSWERED: "user"}
AFTER = {START: ASKED, LED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
CLOSING = {START: (0, ""), ANSWERED: (0, ""), ASKED: (INSERT, "I"), LED: (2 * INSERT, "II")}
LEGAL = ("su", "ua", "au")


@lru_cache(1000)
def edits(initial: str, fault: int, state: int) -> list[tuple[int, str, int]]:
    """(cost, letters, next state) of the ways to treat a turn.

    A kept system turn is L, which sorts as K does among the other letters. An
    insertion stands right before a turn that stays: after deletions it sorts
    first, and a second one only returns to the same state.
    """
    found = [(DELETE, "D", state)]
    if fault == FORCED:
        return found
    extra = CUT_OFF if fault == OPEN else 0
    if state == START and initial == "s":
        found.append((extra, "L", LED))
    for cost, letters, now in ((extra, "", state), (extra + INSERT, "I", AFTER[state])):
        if initial == WANTED[now][0]:
            found.append((cost, letters + "K", AFTER[now]))
        found.append((cost + RELABEL, letters + "R", AFTER[now]))
    return found


def least_to_come(turns: list[tuple[str, int]], ends: dict[int, tuple[int, str]]) -> list[dict[int, int]]:
    """For each turn and state the least that the turns from there on and the closing cost; states without a way are absent."""
    out = [{state: cost for state, (cost, _) in ends.items()}]
    for initial, fault in reversed(turns):
        ahead, now = out[-1], {}
        for state in WANTED:
            costs = [cost + ahead[then] for cost, _, then in edits(initial, fault, state) if then in ahead]
            if costs:
                now[state] = min(costs)
        out.append(now)
    return out[::-1]


def cheapest(turns: list[tuple[str, int]], state: int, ends: dict[int, tuple[int, str]]) -> tuple[int, str] | None:
    """The least (cost, letters) of edits of turns (initial, fault) from a state to one of the ends, each with its own closing.

    Depth first with a stack of its own. A branch is cut when its cost and the
    bound on the rest exceed the best solution so far, when they equal it but
    the letters sort later, and when the same place was reached as cheaply.
    """
    bound = least_to_come(turns, ends)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, state, 0, "")] if state in bound[0] else []
    while stack:
        i, state, cost, letters = stack.pop()
        least = cost + bound[i][state]
        if best and (least > best[0] or least == best[0] and letters > best[1][: len(letters)]):
            continue
        if i == len(turns):
            closed = (least, letters + ends[state][1])
            best = closed if best is None else min(best, closed)
            continue
        ways = []
        for more, added, then in edits(*turns[i], state):
            here = (cost + more, letters + added)
            if then in bound[i + 1] and here < reached.get((i + 1, then), (here[0] + 1,)):
                reached[i + 1, then] = here
                ways.append((here[0] + bound[i + 1][then], here[1], then, here[0]))
        stack.extend((i + 1, then, total, path) for _, path, then, total in sorted(ways, reverse=True))
    return best


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, at), saved: `at` numbers all turns, those of one conversation in order."""
    rows = conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = ["conv_id", "turn", "tie"]
    rows = rows.withColumn("tie", F.xxhash64("role", "text")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return saved(rows.drop("tie").withColumn("at", F.monotonically_increasing_id()), "turns-in-order")


def faults(turns: DataFrame) -> DataFrame:
    """(conv_id, at, turn, initial, fault) with fault blank, duplicate, truncated or null, the first that applies."""
    ending = F.rtrim("text", F.lit(BLANKS))
    firsts = turns.groupBy("conv_id", "role", F.md5("text").alias("digest")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    own = turns.select("conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), (ending == "").alias("blank"),
                       F.right(ending, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    return own.join(firsts, "at", "left").select("conv_id", "at", "turn", "initial", fault.alias("fault"))


_OPTIONS = "array<struct<state:int,then:int,cost:long,letters:string>>"
_KINDS = {None: SOUND, "blank": FORCED, "duplicate": FORCED, "truncated": OPEN}


def _pieces(found: DataFrame) -> DataFrame:
    """Pieces of conversations with their cheapest edits for every state before and after; whole ones with the cheapest alone."""
    conv_type = found.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "at", "whole", "head", "tail", "illegal", "options"]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: list[tuple[str, int]] = []
        conv, begin, last, from_start, out = None, 0, 0, False, []

        def piece(whole: bool) -> dict:
            if whole:
                options = [{"state": START, "then": START, **dict(zip(("cost", "letters"), cheapest(turns, START, CLOSING)))}]
            else:
                solved = [(a, b, cheapest(turns, a, {b: (0, "")})) for a in WANTED for b in WANTED]
                options = [{"state": a, "then": b, "cost": s[0], "letters": s[1]} for a, b, s in solved if s]
            pairs = sum(a + b not in LEGAL for (a, _), (b, _) in zip(turns, turns[1:]))
            return dict(zip(names, (conv, begin, whole, turns[0][0], turns[-1][0], pairs, options)))

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("at", pa.int64()), ("whole", pa.bool_()),
                                          ("head", pa.string()), ("tail", pa.string()), ("illegal", pa.int64()),
                                          ("options", pa.list_(pa.struct([("state", pa.int32()), ("then", pa.int32()),
                                                                          ("cost", pa.int64()), ("letters", pa.string())])))])
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "at", "initial", "fault")]
            for now, at, initial, fault in zip(*columns):
                if turns and (now != conv or len(turns) == PIECE or at != last + 1):
                    out.append(piece(from_start and now != conv))
                    from_start, turns = now != conv, []
                if not turns:
                    conv, begin = now, at
                last = at
                turns.append((initial, _KINDS[fault]))
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
        if turns:
            yield pa.RecordBatch.from_pylist([piece(False)], schema=schema)

    rows = found.select("conv_id", "at", "initial", "fault").repartitionByRange("at").sortWithinPartitions("at")
    return rows.mapInArrow(solve, f"conv_id {conv_type}, at long, whole boolean, head string, tail string, illegal long, options {_OPTIONS}")


def _chained(pieces: DataFrame) -> DataFrame:
    """The edits chosen for each piece of cut conversations, so that all pieces fit together at the least cost."""
    conv_type = pieces.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "at", "state", "cost", "letters", "illegal"]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, way, links, tail, schema = None, {}, [], "", None

        def chosen() -> list[dict]:
            cost, _, state = min((way[s][0] + CLOSING[s][0], way[s][1], s) for s in way)
            out = []
            for at, illegal, survivors in reversed(links):
                before, own, letters = survivors[state]
                if not out:
                    own, letters = own + CLOSING[state][0], letters + CLOSING[state][1]
                out.append(dict(zip(names, (conv, at, before, own, letters, illegal))))
                state = before
            return out

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("at", pa.int64()), ("state", pa.int32()),
                                          ("cost", pa.int64()), ("letters", pa.string()), ("illegal", pa.int64())])
            out = []
            for row in batch.to_pylist():
                if not links or row["conv_id"] != conv:
                    out += chosen() if links else []
                    conv, way, links, tail = row["conv_id"], {START: (0, 0)}, [], None
                # Of the ways that end in one state, the cheapest survives; ties go to the letters that sort first.
                ends: dict[int, tuple] = {}
                for o in row["options"]:
                    if o["state"] in way:
                        cost, rank = way[o["state"]]
                        key = (cost + o["cost"], rank, o["letters"], o["state"], o["cost"])
                        ends[o["then"]] = min(ends.get(o["then"], key), key)
                order = sorted(ends, key=lambda s: ends[s][1:3])
                way = {s: (ends[s][0], order.index(s)) for s in ends}
                joint = tail is not None and tail + row["head"] not in LEGAL
                links.append((row["at"], row["illegal"] + joint, {s: (e[3], e[4], e[2]) for s, e in ends.items()}))
                tail = row["tail"]
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if links:
            yield pa.RecordBatch.from_pylist(chosen(), schema=schema)

    rows = pieces.select("conv_id", "at", "head", "tail", "illegal", "options").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return rows.mapInArrow(chain, f"conv_id {conv_type}, at long, state int, cost long, letters string, illegal long")


def solved(found: DataFrame) -> DataFrame:
    """(conv_id, at, state, cost, letters, illegal), saved: the chosen edits of each piece, which begins at turn `at` in a state."""
    pieces = saved(_pieces(found), "conversation-pieces")
    one = F.col("options")[0]
    whole = pieces.filter("whole").select("conv_id", "at", one["state"].alias("state"), one["cost"].alias("cost"),
                                          one["letters"].alias("letters"), "illegal")
    return saved(whole.unionAll(_chained(pieces.filter("NOT whole"))), "conversation-edits")


def repaired(turns: DataFrame, chosen: DataFrame) -> DataFrame:
    """The turns after the edits: (conv_id, at, part, role, text), to be read in the order of at and part."""
    conv_type = chosen.schema["conv_id"].dataType.simpleString()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                at, part, state = row["at"], 0, row["state"]
                for letter in row["letters"]:
                    if letter in "IKR":
                        out.append((row["conv_id"], at, part, None if letter == "K" else WANTED[state], letter == "I"))
                        state, part = AFTER[state], part + 1
                    elif letter == "L":
                        out.append((row["conv_id"], at, part, None, False))
                        state = LED
                    if letter != "I":
                        at, part = at + 1, 0
            columns = list(zip(*out)) or [()] * 5
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["conv_id", "at", "part", "new_role", "inserted"])

    lines = chosen.select("conv_id", "at", "state", "letters").mapInArrow(
        spell, f"conv_id {conv_type}, at long, part int, new_role string, inserted boolean")
    text = F.when(F.col("inserted"), "").otherwise(F.col("text"))
    return lines.join(turns.select("at", "role", "text"), "at", "left").select(
        "conv_id", "at", "part", F.coalesce("new_role", "role").alias("role"), text.alias("text"))


def fingerprints(lines: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation as lines `role:text`, hashed as they stream by.

    SHA-256 has to read a conversation from its start to its end, so one task does; it holds one batch of lines.
    """
    conv_type = lines.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for now, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if running is None or now != conv:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = now, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             names=["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], names=["conv_id", "sha256"])

    rows = lines.select("conv_id", "at", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return rows.select("conv_id", "line").mapInArrow(digest, f"conv_id {conv_type}, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its missing turn numbers, faults, the cost and letters of the cheapest repair, and the result's SHA-256.

    Columns: conv_id, gaps, blank, duplicate, truncated, illegal (neighbours
    whose roles can't follow each other), cost, audit, repaired_sha256.
    """
    turns = in_order(conversations)
    found = saved(faults(turns), "turn-faults")
    chosen = solved(found)
    kinds = ("blank", "duplicate", "truncated")
    # Counting per turn number first spreads a long conversation over many tasks.
    counts = (found.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == k).alias(k) for k in kinds]).groupBy("conv_id")
              .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
                   *[F.sum(k).alias(k) for k in kinds]))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letters"))), lambda p: p["letters"]), "")
    edited = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                           F.translate(letters, "L", "K").alias("audit"))
    empty = hashlib.sha256().hexdigest()
    return (counts.join(edited, "conv_id").join(fingerprints(repaired(turns, chosen)), "conv_id", "left")
            .select("conv_id", "gaps", *kinds, "illegal", "cost", "audit", F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256")))
