"""Pack tokenised documents into sequences of a fixed number of tokens with as little padding as possible.

Bin completion: around the longest piece left, the search enumerates the
undominated fillings of the rest of the sequence, keeps the fullest ones and
backtracks while the padding spent so far still allows fewer sequences than the
best packing found.  It works on the count of pieces of each length, at most
one number per length, whatever the size of the corpus; the pieces themselves
stay on the executors and look up their places by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.llm.tables import saved
from curvecast.llm.word_ids import encoder

PIECES = "doc_id {}, piece int, start long, length long, ids binary, part int, nth long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Token ids of every document with an end id, cut into pieces of at most capacity tokens.

    A null or empty text gives the end id alone.  Only documents beyond the
    capacity are cut; their first piece takes the remainder, the others are
    full.  ids holds little-endian unsigned 32-bit numbers.  part and nth count
    the pieces of one length within the task that cut them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(tokenizer).encode, np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            rows, index = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text) + end
                size, start, piece = len(ids) // 4, 0, 0
                while start < size:
                    length = (size - start) % capacity or capacity
                    rows.append((piece, start, length, ids[4 * start:4 * (start + length)], part, int(seen[length])))
                    index.append(i)
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(index)), *columns],
                                             ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(key))


def fillings(counts: np.ndarray, room: int, most: int = 3, steps: int = 400) -> list[tuple[int, tuple[int, ...]]]:
    """The fullest undominated ways to fill a room with the lengths in stock, as (padding, lengths).

    A filling is dominated when a length in stock could replace two of its
    pieces: it would leave the smaller, more useful pieces for later.
    """
    stock = np.flatnonzero(counts[:room + 1]).tolist()
    found: list[tuple[int, tuple[int, ...]]] = []
    left = [steps]

    def fill(room: int, chosen: tuple[int, ...], top: int) -> None:
        at = bisect_right(stock, min(room, top)) - 1
        while at >= 0 and chosen.count(stock[at]) >= counts[stock[at]]:
            at -= 1
        if at < 0 or room == 0:
            if not any(a + b in chosen or counts[a + b] > 0 for i, a in enumerate(chosen) for b in chosen[i + 1:]):
                found.append((room, chosen))
            return
        while at >= 0 and left[0] > 0 and (not found or min(found)[0] > 0):
            length = stock[at]
            if chosen.count(length) < counts[length]:
                left[0] -= 1
                fill(room - length, (*chosen, length), length)
            at -= 1

    fill(room, (), room)
    if not found:  # every filling seen was dominated: take the largest pieces that fit, one after another
        chosen: tuple[int, ...] = ()
        for length in reversed(stock):
            while length <= room and chosen.count(length) < counts[length]:
                chosen, room = (*chosen, length), room - length
        found = [(room, chosen)]
    return sorted(set(found))[:most]


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing on counts: longest pieces first, each into the fullest sequence with room for it."""
    bins: dict[int, dict[tuple[int, ...], int]] = {capacity: {(): int(counts.sum())}}  # by room left
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = min(r for r in bins if r >= length)
            lengths, times = bins[room].popitem()
            copies = min(room // length, n)
            used = min(times, n // copies)
            if used < times:
                bins[room][lengths] = times - used
            if not bins[room]:
                del bins[room]
            n -= used * copies
            fuller = bins.setdefault(room - length * copies, {})
            key = lengths + (length,) * copies
            fuller[key] = fuller.get(key, 0) + used
    return [(times, lengths) for group in bins.values() for lengths, times in group.items() if lengths]


def plan_sequences(counts: np.ndarray, capacity: int, tries: int = 10_000) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, lengths in each) for the given count of pieces of each length.

    Branch and bound from the best-fit packing as first incumbent: branches
    whose padding cannot lead to fewer sequences are cut, deepest first, until
    the total of tokens proves the packing best or tries branches were looked at.
    """
    total = int((counts * np.arange(len(counts))).sum())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    best_count = sum(times for times, _ in best)

    def branches(stock: np.ndarray) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        longest = int(np.flatnonzero(stock)[-1])
        stock[longest] -= 1
        ways = fillings(stock, capacity - longest)
        stock[longest] += 1
        for padding, lengths in ways:
            lengths = (longest, *lengths)
            times = min(int(stock[x]) // lengths.count(x) for x in set(lengths))
            yield padding, times, lengths

    stock, path, padding = counts.astype(np.int64), [], 0
    stack = [branches(stock)] if best_count > bound else []
    while stack and tries > 0:
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
            if path:
                spent, times, lengths = path.pop()
                padding -= spent * times
                for x in lengths:
                    stock[x] += times
            continue
        spent, times, lengths = step
        tries -= 1
        if padding + spent * times > (best_count - 1) * capacity - total:
            continue
        path.append(step)
        padding += spent * times
        for x in lengths:
            stock[x] -= times
        if stock.any():
            stack.append(branches(stock))
            continue
        used = sum(times for _, times, _ in path)
        if used < best_count:
            best, best_count = [(times, lengths) for _, times, lengths in path], used
        if best_count <= bound:
            break
        stack.append(iter(()))
    return best


def places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """For each length and range of ranks in it: the first sequence, copies in a sequence and the first offset."""
    rows, taken, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            copies = lengths.count(length)
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, copies, offset))
            taken[length] = rank + times * copies
            offset += length * copies
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "copies", "offset"), table.T))


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to written pieces (see cut_pieces); other columns pass through.

    Sequences hold at most capacity tokens without gaps.  Pieces of one length
    are interchangeable, so each takes the place of its rank among them.  An
    empty table gives an empty table.
    """
    stock = pieces.groupBy("part", "length").agg((F.max("nth") + 1).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(stock.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "piece_ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in before.groupBy("length").agg(F.sum("pieces")).collect():  # one row a length at most
        counts[length] = n
    at = places(plan_sequences(counts, capacity))
    # Ranks of a length start anew, so one ascending key covers both.
    span = int(counts.max()) + 1
    keys = at["length"] * span + at["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank_"))
            row = np.searchsorted(keys, length * span + rank, "right") - 1
            k = rank - at["rank"][row]
            sequence = at["sequence"][row] + k // at["copies"][row]
            offset = at["offset"][row] + k % at["copies"][row] * length
            kept = [c for c in batch.schema.names if c != "rank_"]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept),
                                              pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    ranked = pieces.join(before.drop("pieces"), ["part", "length"]).select(
        *(pieces[c] for c in pieces.columns if c not in ("part", "nth")), (F.col("nth") + F.col("before")).alias("rank_"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank_")
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = saved(cut_pieces(docs, tokenizer, end_id, capacity), "pieces")
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """Whole sequences from placed pieces that kept their ids: sequence_id, ids (bytes), doc_ids in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.expr("aggregate(p.ids, cast('' as binary), (a, x) -> concat(a, x))").alias("ids"),
        F.col("p.doc_id").alias("doc_ids"))
