"""The cheapest edits that give a damaged conversation its order of roles back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024  # turns of a conversation that are solved together
AT_ONCE = 1 << 17  # turns of all blocks that are solved together
FAR = 1 << 40
ORDER = ("turn", "role", "lead", "print")
SPACE = " \t\n\x0b\x0c\r"

# Costs of the edits. A kept or re-roled turn that breaks off costs CUT more.
DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3
# States: nothing yet, after a system turn, after a user's, after an assistant's; 4 is impossible.
ADDED = np.array([2, 2, 3, 2])  # by state: the next one when a user or assistant turn is added
KEPT = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])  # by role (s, u, a, other) and state
END = ((0, ""), (6, "II"), (3, "I"), (0, ""))  # by state: cost and edits that finish a conversation
EDITS = np.frombuffer(b"\0DIKR", np.uint8)


def turn_codes(turns: DataFrame) -> DataFrame:
    """Each distinct turn of a conversation with a letter per copy that tells role and fault.

    The letters run from A to P: four for each role (system, user, assistant, other), which
    stand for no fault, a text that breaks off, a duplicate and a blank text.
    """
    body = F.rtrim("text", F.lit(SPACE))
    marked = _ordered(turns).withColumns({
        "blank": body == "", "cut": ~F.right(body, F.lit(1)).isin(".", "!", "?")})
    once = marked.groupBy("chat", *ORDER, "blank", "cut").agg(F.count("*").cast("int").alias("copies"))
    again = (once.groupBy("chat", "role", "print").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    role = F.coalesce(F.expr("CASE left(role, 1) WHEN 's' THEN 0 WHEN 'u' THEN 1 WHEN 'a' THEN 2 END"), F.lit(3))

    def letter(fault: F.Column) -> F.Column:
        return F.char(65 + 4 * role + fault)

    seen = F.coalesce(F.struct("turn") != F.col("first"), F.lit(False))
    fault = F.when(F.col("blank"), 3).when(seen, 2).when(F.col("cut"), 1).otherwise(0)
    more = F.when(F.col("blank"), 3).otherwise(2)
    return once.join(again, ["chat", "role", "print"], "left").select(
        "chat", *ORDER, F.concat(letter(fault), F.repeat(letter(more), F.col("copies") - 1)).alias("codes"))


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with the columns that order them; a conversation is a struct, so that NULL equals NULL."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.struct("conv_id").alias("chat"), "turn", role, text).withColumns(
        {"lead": F.substring("text", 1, 64), "print": F.sha2("text", 256)})


def solved(codes: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest edits of blocks of turns, from every state to every state.

    Returns costs, edits and next nodes. A node is a turn still to come, a block, a state and the
    state wanted at the end; the edit that leaves it is the first by letter among the cheapest.
    """
    lengths = np.array([len(c) for c in codes])
    longest, n = int(lengths.max()), len(codes)
    rows = np.zeros((longest, n), np.int64)
    for i, c in enumerate(codes):
        rows[:len(c), i] = np.frombuffer(c.encode(), np.uint8) - 65
    block, ends = np.arange(n)[:, None], np.where(np.eye(5, 4, dtype=bool), 0, FAR)
    costs = np.empty((longest + 1, n, 5, 4), np.int64)
    costs[:] = ends
    edits = np.zeros((longest + 1, n, 4, 4), np.int8)
    nodes = np.arange(edits.size).reshape(edits.shape)
    to = nodes.copy()
    for j in range(longest - 1, -1, -1):
        after, fault, kept = costs[j + 1], rows[j] & 3, KEPT[rows[j] >> 2]
        extra = np.where(fault > 1, FAR, CUT * (fault == 1))[:, None, None]
        delete, keep, rerole = after[:, :4] + DELETE, after[block, kept] + extra, after[:, ADDED] + REROLE + extra
        best = np.minimum(np.minimum(delete, keep), rerole)
        insert = np.minimum(best, best[:, ADDED] + INSERT)[:, ADDED] + INSERT
        best = np.minimum(best, insert)
        live = (j < lengths)[:, None, None]
        edit = np.select([~live, delete == best, insert == best, keep == best], [0, 1, 2, 3], 4)
        later = nodes[j + 1]
        costs[j, :, :4] = np.where(live, best, ends[:4])
        edits[j] = edit
        to[j] = np.select([edit == 0, edit == 1, edit == 2, edit == 3],
                          [nodes[j], later, nodes[j][:, ADDED], later[block, np.minimum(kept, 3)]], later[:, ADDED])
    return costs, edits, to


def ranks(edits: np.ndarray, to: np.ndarray) -> np.ndarray:
    """For every node, the place of its edits among those of all nodes, by letters.

    Nodes are ranked by their first edit, then by their first 2, 4, 8 and so on: the next ranking
    sorts pairs of a node's rank and that of the node which a doubled pointer leads to.
    """
    rank, to = edits.ravel().astype(np.int64), to.ravel()
    for _ in range((2 * len(edits)).bit_length()):
        rank = np.unique(rank * len(rank) + rank[to], return_inverse=True)[1]
        to = to[to]
    return rank.reshape(edits.shape)


def edits_between(edits: np.ndarray, to: np.ndarray, entry: list[int], leave: list[int]) -> list[str]:
    """Each block's edits from one state to another, read by pointers that double their reach."""
    path = np.arange(edits.size).reshape(edits.shape)[0, np.arange(len(entry)), entry, leave][:, None]
    letters, to = EDITS[edits.ravel()], to.ravel()
    while letters[path[:, -1]].any():
        path, to = np.concatenate([path, to[path]], axis=1), to[to]
    return [bytes(row).rstrip(b"\0").decode() for row in letters[path]]


def alike(codes: list[str]) -> Iterator[list[int]]:
    """Numbers of blocks of similar length, so many at a time that they fit in memory."""
    by_length: dict[int, list[int]] = {}
    for i, c in enumerate(codes):
        by_length.setdefault(len(c).bit_length(), []).append(i)
    for bits, group in by_length.items():
        most = max(1, AT_ONCE >> bits)
        yield from (group[i:i + most] for i in range(0, len(group), most))


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut stretches of turns into blocks, each with its costs and ranks from state to state."""
    for batch in batches:
        found = [(chat, part, i, codes[i:i + BLOCK]) for chat, part, codes in zip(
            *(batch[c].to_pylist() for c in ("chat", "part", "codes")), strict=True) for i in range(0, len(codes), BLOCK)]
        codes, costs, places = [f[3] for f in found], [b""] * len(found), [b""] * len(found)
        for group in alike(codes):
            cost, edits, to = solved([codes[i] for i in group])
            rank = ranks(edits, to)[0]
            for k, i in enumerate(group):
                costs[i], places[i] = cost[0, k, :4].tobytes(), rank[k].tobytes()
        chats, parts, starts, codes = zip(*found, strict=True) if found else ([],) * 4
        yield pa.RecordBatch.from_arrays([
            pa.array(chats, batch.schema.field("chat").type), pa.array(parts, pa.int64()), pa.array(starts, pa.int64()),
            pa.array(codes, pa.string()), pa.array(costs, pa.binary()), pa.array(places, pa.binary())],
            ["chat", "part", "start", "codes", "costs", "ranks"])


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose each block's first and last state: the cheapest way, then the least edits by letter."""
    for batch in batches:
        rows = []
        for chat, blocks in zip(batch["chat"].to_pylist(), batch["blocks"].to_pylist(), strict=True):
            costs = [np.frombuffer(b["costs"], np.int64).reshape(4, 4) for b in blocks]
            left = [np.array([cost for cost, _ in END])]
            for cost in reversed(costs):
                left.append((cost + left[-1]).min(1))
            state, total, before = 0, int(left.pop()[0]), ""
            for i, (b, cost) in enumerate(zip(blocks, costs, strict=True)):
                rest, rank = cost[state] + left.pop(), np.frombuffer(b["ranks"], np.int64).reshape(4, 4)[state]
                leave = min(range(4), key=lambda x: (rest[x], rank[x]))
                last = i + 1 == len(blocks)
                rows.append((chat, i, before + b["codes"], state, leave, END[leave][1] if last else "", total))
                state, before = leave, b["codes"][-1]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [batch.schema.field("chat").type, pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["chat", "block", "codes", "entry", "leave", "tail", "cost"])


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block, its faults, and its neighbours whose roles may not follow each other."""
    for batch in batches:
        numbers, entry, leave = (batch[c].to_pylist() for c in ("block", "entry", "leave"))
        with_before = batch["codes"].to_pylist()
        codes = [c[min(b, 1):] for b, c in zip(numbers, with_before, strict=True)]
        audits = [""] * len(codes)
        for group in alike(codes):
            _, edits, to = solved([codes[i] for i in group])
            found = edits_between(edits, to, [entry[i] for i in group], [leave[i] for i in group])
            for i, audit in zip(group, found, strict=True):
                audits[i] = audit
        faults, illegal = [], []
        for own, c in zip(codes, with_before, strict=True):
            faults.append(np.bincount((np.frombuffer(own.encode(), np.uint8) - 65) & 3, minlength=4))
            role = np.frombuffer(c.encode(), np.uint8) - 65 >> 2
            illegal.append(int((~np.isin(4 * role[:-1] + role[1:], (1, 6, 9))).sum()))  # su, ua and au
        _, cut, duplicate, blank = np.array(faults, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_pydict({
            "chat": batch["chat"], "block": batch["block"], "cost": batch["cost"], "blank": blank, "duplicate": duplicate,
            "truncated": cut, "illegal": pa.array(illegal, pa.int64()),
            "audit": pa.array([a + t for a, t in zip(audits, batch["tail"].to_pylist(), strict=True)], pa.string())})


def repairs(turns: DataFrame) -> DataFrame:
    """Find for each conversation the cheapest edits after which its roles follow each other.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by ``turn`` (NULL first), then by
    role and text. A repaired conversation has an optional system turn, then user and assistant
    in turns, the assistant last, or is empty. Keeping a turn is free; giving it the role of user
    or assistant costs 3, deleting it 4, inserting an empty turn 3, and leaving a text that does
    not end in ``.``, ``!`` or ``?`` 3. Blank turns and repetitions of an earlier turn are deleted.

    Returns for each ``conv_id``: ``gaps`` in its turn numbers, the number of ``blank``, ``duplicate``
    and ``truncated`` turns (the first that holds) and of ``illegal`` neighbours, the ``cost``, and
    ``audit``, an initial for each edit (Delete, Insert, Keep, Rerole), the first by letters
    of the cheapest. NULL roles and texts count as one blank, a NULL ``conv_id`` as one
    conversation. An empty table gives an empty one.

    A conversation may hold a large share of all turns. Turns are sorted into even ranges, each
    cut into blocks that are solved by themselves for all states they may begin and end in;
    what meets in one task is a few numbers a block and, like the audit itself, a letter a turn.
    """
    chat = f"chat struct<conv_id: {turns.schema['conv_id'].dataType.simpleString()}>"
    coded = turn_codes(turns)
    stretches = (coded.repartitionByRange("chat", *ORDER).sortWithinPartitions("chat", *ORDER)
                 .select("chat", F.spark_partition_id().cast("long").alias("part"),
                         F.struct(F.monotonically_increasing_id().alias("at"), "codes").alias("turn"))
                 .groupBy("chat", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
                 .select("chat", "part", F.array_join("turns.codes", "").alias("codes")))
    blocks = stretches.mapInArrow(_weigh, f"{chat}, part long, start long, codes string, costs binary, ranks binary")
    routed = (blocks.groupBy("chat")
              .agg(F.array_sort(F.collect_list(F.struct("part", "start", "codes", "costs", "ranks"))).alias("blocks"))
              .mapInArrow(_route, f"{chat}, block long, codes string, entry int, leave int, tail string, cost long"))
    counts = ("blank", "duplicate", "truncated", "illegal")
    audited = (routed.repartition("chat", "block")
               .mapInArrow(_audit, f"{chat}, block long, cost long, {', '.join(f'{c} long' for c in counts)}, audit string")
               .groupBy("chat").agg(*(F.sum(c).alias(c) for c in counts), F.first("cost").alias("cost"),
                                    F.array_sort(F.collect_list(F.struct("block", "audit"))).alias("audits"))
               .withColumn("audit", F.array_join("audits.audit", "")))
    gaps = turns.groupBy(F.struct("conv_id").alias("chat")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    return gaps.join(audited, "chat").select("chat.conv_id", "gaps", *counts, "cost", "audit")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the edits that ``repairs`` found for the same turns.

    Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` of each turn that is left or
    inserted. All turns of a conversation lie in one partition and in order, but are read
    one after the other and never held together.
    """
    audits = repairs.select(F.struct("conv_id").alias("chat"), F.lit(0).alias("kind"), F.col("audit").alias("text"))
    rows = _ordered(turns).withColumn("kind", F.lit(1)).unionByName(audits, allowMissingColumns=True)
    rows = (rows.repartition("chat").sortWithinPartitions("chat", "kind", *ORDER)
            .select("chat.conv_id", "kind", "role", "text"))

    def answering(role: str) -> str:
        return "assistant" if role[:1] == "u" else "user"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, role = "", 0, 0, ""
        for batch in batches:
            out = []
            for chat, kind, own, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    audit, at, place, role = text, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role = own if edit == "K" else answering(role)
                        out.append((chat, place, role, text, edit))
                        place += 1
                while audit[at:at + 1] == "I":
                    role = answering(role)
                    out.append((chat, place, role, "", "I"))
                    at, place = at + 1, place + 1
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["conv_id", "place", "role", "text", "edit"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"conv_id {kind}, place long, role string, text string, edit string")
