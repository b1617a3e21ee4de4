"""Repairing the order of speakers in conversations by the cheapest edits.

A sound conversation is empty or has an optional system turn followed by pairs
of a user and an assistant turn.  Turns can be kept, given to another speaker
or deleted, and empty turns can be inserted; blank turns and copies of an earlier
turn must go.  Dynamic programming over the turns finds the cheapest edits, ties
to the first in the alphabet.

The cost vectors (cheapest completion from each state) are never all stored.
A conversation of n turns is cut into blocks of about the square root of n.  Each
block gives a small matrix of costs between states, the matrices give the cost
vector at every block's end, and a block's own vectors are found again when its
edits are written.  Blocks are dealt over tasks, so one long conversation is
repaired by many of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import stored
from tablecraft.operators.windows import global_position
from tablecraft.session import ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
LEAST_BLOCK = 256

# States: nothing said yet, or the speaker of the last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
SPEAKERS = ("", "system", "user", "assistant")
# From which state to which a kept turn of a speaker leads; other speakers' turns cannot be kept.
KEPT = ((), ((NOTHING, SYSTEM),), ((NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)), ((USER, ASSISTANT),))
# A turn's code is its speaker (0: another one) plus one of these.
SOUND, TRUNCATED, DOOMED = 0, 4, 8
FINISH = (0, 2 * INSERT_COST, INSERT_COST, 0)
NEVER = 1 << 60


def costs_before(code: int, after: Sequence[int]) -> list[int]:
    """Cheapest completion from each state before a turn, given those after it."""
    costs = [DELETE_COST + cost for cost in after]
    if code < DOOMED:
        extra = TRUNCATED_COST if code >= TRUNCATED else 0
        for state, speaker in enumerate(NEXT_SPEAKER):
            costs[state] = min(costs[state], REROLE_COST + extra + after[speaker])
        for state, speaker in KEPT[code % 4]:
            costs[state] = min(costs[state], extra + after[speaker])
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, INSERT_COST + assistant), min(assistant, INSERT_COST + user)
    costs[NOTHING] = min(costs[NOTHING], INSERT_COST + costs[USER])
    costs[SYSTEM] = min(costs[SYSTEM], INSERT_COST + costs[USER])
    return costs


def block_costs(codes: Iterable[int], after: Sequence[int]) -> list[Sequence[int]]:
    """Cost vectors before each turn of a block, and ``after`` as the last."""
    vectors = [after]
    for code in reversed(list(codes)):
        vectors.append(costs_before(code, vectors[-1]))
    return vectors[::-1]


def walk(codes: Sequence[int], after: Sequence[int], state: int) -> Iterator[tuple[int, str, int, int]]:
    """The first in the alphabet of the cheapest edits of a block: turn number, edit, new state and cost."""
    vectors = block_costs(codes, after)
    for i, code in enumerate(codes):
        here, then, edit = vectors[i], vectors[i + 1], INSERT
        extra, kept = TRUNCATED_COST if code >= TRUNCATED else 0, dict(KEPT[code % 4])
        while edit == INSERT:
            speaker = NEXT_SPEAKER[state]
            if here[state] == DELETE_COST + then[state]:
                edit, cost = DELETE, DELETE_COST
            elif here[state] == INSERT_COST + here[speaker]:
                state, cost = speaker, INSERT_COST
            elif code < DOOMED and state in kept and here[state] == extra + then[kept[state]]:
                edit, state, cost = KEEP, kept[state], extra
            else:
                edit, state, cost = REROLE, speaker, REROLE_COST + extra
            yield i, edit, state, cost


def _cost_matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cheapest way through each block from every state to every state."""
    ends = [[0 if i == j else NEVER for j in range(4)] for i in range(4)]
    for batch in batches:
        matrices = [[cost for end in ends for cost in block_costs(codes, end)[0]] for codes in batch["codes"]]
        yield batch[["start", "block"]].assign(matrix=matrices)


def _checkpoints(blocks: pd.DataFrame) -> pd.DataFrame:
    """The cost vector at the end of each block of one conversation."""
    blocks, after, vectors = blocks.sort_values("block", ascending=False), FINISH, []
    for matrix in blocks["matrix"]:
        vectors.append(after)
        after = [min(int(matrix[4 * end + state]) + after[end] for end in range(4)) for state in range(4)]
    return blocks[["start", "block"]].assign(after=vectors)


def _exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state in which each block's edits end, for every state in which they may start."""
    for batch in batches:
        exits = []
        for codes, after in zip(batch["codes"], batch["after"]):
            after, ends = [int(cost) for cost in after], []
            for state in range(4):
                for _, _, state, _ in walk(codes, after, state):
                    pass
                ends.append(state)
            exits.append(ends)
        yield batch[["start", "block"]].assign(exits=exits)


def _entries(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of one conversation really starts."""
    blocks, state, states = blocks.sort_values("block"), NOTHING, []
    for exits in blocks["exits"]:
        states.append(state)
        state = int(exits[state])
    return blocks[["start", "block"]].assign(entry=states)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit.  An inserted turn has the place of the turn that follows it and a smaller ``step``."""
    for batch in (b.slice(at, 64) for b in batches for at in range(0, len(b), 64)):
        source, rows = [], []
        for n, (codes, after, state, first, last) in enumerate(zip(
                *(batch[c].to_pylist() for c in ("codes", "after", "entry", "first", "last")))):
            step, turn = 0, 0
            for i, edit, state, cost in walk(codes, after, state):
                step, turn = step + 1 if i == turn else 0, i
                rows.append((first + i, step, edit, SPEAKERS[state], cost))
            if last:  # what is still missing after the last turn
                for step in range(FINISH[state] // INSERT_COST):
                    state = NEXT_SPEAKER[state]
                    rows.append((first + len(codes), step, INSERT, SPEAKERS[state], INSERT_COST))
            source += [n] * (len(rows) - len(source))
        places, steps, edits, speakers, costs = zip(*rows) if rows else ([],) * 5
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"].take(pa.array(source, pa.int64())), pa.array(places, pa.int64()), pa.array(steps, pa.int32()),
            pa.array(edits, pa.string()), pa.array(speakers, pa.string()), pa.array(costs, pa.int64())],
            ["conv_id", "place", "step", "edit", "speaker", "cost"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in one order of all conversations, written below the checkpoint folder.

    Turns are ordered by ``turn`` (null first), then by role and text.  Null roles
    and texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"),
                                 F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1)).alias("end"))
    # Long texts stay out of the sort keys, of which Spark samples some.
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(100)), F.col("digest")]
    return global_position(turns, order, "place")


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, place`` of every ordered turn with the first ``fault`` that holds, if any.

    ``blank``: nothing but white space.  ``duplicate``: role and text as in an
    earlier turn.  ``truncated``: does not end in ``.``, ``!`` or ``?``.  ``start`` is
    the first place of the conversation and ``turns`` their number.
    """
    slim = turns.drop("text")
    first = slim.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    whole = slim.groupBy(F.col("conv_id").alias("own")).agg(F.min("place").alias("start"), F.count("*").alias("turns"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(
        ~F.col("end").isin(".", "!", "?"), "truncated")
    return stored(slim.join(first, "place", "left").join(whole, F.col("conv_id").eqNullSafe(F.col("own"))).select(
        "conv_id", "turn", "role", "place", "start", "turns", fault.alias("fault")), "turn-faults")


def cheapest_edits(faults: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """``conv_id, place, step, edit, speaker, cost`` of every edit, in the order of ``place, step``.

    ``faults`` come from ``find_faults``.  Edits are D (delete), I (insert), K
    (keep) and R (give to another speaker).
    """
    ship_package(faults.sparkSession)
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(DOOMED)
    length = F.greatest(F.ceil(F.sqrt("turns")), F.lit(least_block))
    block = F.floor((F.col("place") - F.col("start")) / length)
    cut = faults.select("conv_id", "start", "place", block.alias("block"), F.ceil(F.col("turns") / length).alias("blocks"),
                       (speaker + fault).alias("code"))
    blocks = stored(cut.groupBy("conv_id", "start", "block", "blocks").agg(
        F.sort_array(F.collect_list(F.struct("place", "code"))).alias("rows")).select(
        "conv_id", "start", "block", "blocks", F.col("rows")[0]["place"].alias("first"), F.col("rows")["code"].alias("codes")),
        "turn-blocks")
    key, long = ["start", "block"], blocks.where("blocks > 1")
    vectors = stored(long.mapInPandas(_cost_matrices, "start long, block long, matrix array<long>").groupBy("start").applyInPandas(
        _checkpoints, "start long, block long, after array<long>"), "checkpoints")
    entries = long.join(vectors, key).mapInPandas(_exits, "start long, block long, exits array<int>").groupBy("start").applyInPandas(
        _entries, "start long, block long, entry int")
    # A conversation of one block starts with nothing said and ends at its end.
    ready = blocks.join(vectors, key, "left").join(entries, key, "left").select(
        "conv_id", "first", "codes", F.coalesce("after", F.array(*[F.lit(c).cast("long") for c in FINISH])).alias("after"),
        F.coalesce("entry", F.lit(NOTHING)).alias("entry"), (F.col("block") == F.col("blocks") - 1).alias("last"))
    return ready.mapInArrow(_edits, "conv_id long, place long, step int, edit string, speaker string, cost long")


def repair_turns(turns: DataFrame, faults: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """The edits with the ``role`` and ``text`` of the turn they leave; both are null for deleted turns."""
    edits = stored(cheapest_edits(faults, least_block), "turn-edits")
    edited = edits.where(F.col("edit") != INSERT).join(turns.select("place", "role", "text"), "place")
    gone, kept = F.col("edit") == DELETE, F.col("edit") == KEEP
    columns = ["conv_id", "place", "step", "edit", "cost"]
    return edited.select(*columns, F.when(kept, F.col("role")).when(~gone, F.col("speaker")).alias("role"),
                         F.when(~gone, F.col("text")).alias("text")).unionByName(
        edits.where(F.col("edit") == INSERT).select(*columns, F.col("speaker").alias("role"), F.lit("").alias("text")))


def repair_conversations(conversations: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """The repaired turns: ``conv_id, place, step, role, text``, in the order of ``place, step``.

    Other columns are not read.  Rows without a ``conv_id`` form one conversation.
    Null roles and texts count as empty; an empty text is blank and its turn goes.
    An empty table gives an empty result.
    """
    turns = ordered_turns(conversations)
    return repair_turns(turns, find_faults(turns), least_block).where(F.col("edit") != DELETE).drop("edit", "cost")


def _join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits, total cost and the digest of the remaining turns of each conversation of a sorted stream."""
    current, edits, cost, digest = None, [], 0, None
    names = ["own", "cost", "audit", "repaired_sha256"]

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()), pa.array([cost], pa.int64()),
                                           pa.array(["".join(edits)]), pa.array([digest.hexdigest()])], names)

    for batch in batches:
        done = []
        for conv_id, edit, spent, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "cost", "role", "text"))):
            if current != (conv_id,):
                if current:
                    done.append(result())
                current, edits, cost, digest, between = (conv_id,), [], 0, sha256(), b""
            edits.append(edit)
            cost += spent
            if edit != DELETE:
                digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                between = b"\n"
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if current:
        yield result()


def repair_report(conversations: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """One row per conversation: what was wrong with it and how it was repaired.

    ``gaps``: numbers missing between its least and largest ``turn``; ``blank``,
    ``duplicate``, ``truncated``: turns with that fault; ``illegal``: neighbours that
    no sound conversation has; ``cost`` and ``audit``: of its edits, as one string;
    ``repaired_sha256``: of its remaining turns, each as ``role:text``, joined by
    line breaks.  Texts pass through a task one after the other and are not held.
    """
    turns = ordered_turns(conversations)
    faults = find_faults(turns)
    initial = F.left("role", F.lit(1))
    after = faults.select((F.col("place") - 1).alias("place"), F.col("start").alias("next_start"), F.col("turn").alias("next_turn"),
                          initial.alias("next_initial"))
    neighbours = F.coalesce(F.col("next_start") == F.col("start"), F.lit(False))
    last_of_turn = F.col("turn").isNotNull() & ~(neighbours & F.col("turn").eqNullSafe(F.col("next_turn")))
    counts = faults.join(after, "place", "left").groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(last_of_turn), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(neighbours & ~F.concat(initial, "next_initial").isin("su", "ua", "au")).alias("illegal"))
    repaired = repair_turns(turns, faults, least_block).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    digests = repaired.select("conv_id", "edit", "cost", "role", "text").mapInArrow(
        _join_turns, "own long, cost long, audit string, repaired_sha256 string")
    return counts.join(digests, F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")
