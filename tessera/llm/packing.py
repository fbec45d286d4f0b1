"""Best-fit packing of token sequences by a linear grouping scheme.

Texts are tokenized, cut where they are longer than a sequence, and packed so
that few sequences are needed.  Which texts share a sequence depends only on
how many pieces there are of each length, a table of at most ``capacity``
numbers however large the corpus is.  The plan is made from that table:

1. Large lengths are put into groups of equal size and rounded up to the
   largest length of their group.
2. For the few rounded sizes, configurations are chosen that fill a sequence
   best, and used as often as the groups allow.
3. The actual pieces take the places of the rounded ones.
4. Small pieces go, longest first, where they leave the least room.

Pieces then look up their place by length and by their rank within it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import BytePairEncoder, read_tokenizer, shared_encoder
from tessera.llm.texts import documents, stored, text_column

CAPACITY = 4096
# Rounded sizes, and the part of a sequence above which a length counts as large.  Which
# pair packs tightest depends on the lengths, so each plan is made and the best one kept.
GROUPINGS = [(160, 1 / 8), (300, 1 / 4), (600, 1 / 2)]
SALTS = 64  # parts into which pieces of one length are ranked separately


def _configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest sequence that holds the largest size left: how many of each size."""
    largest = next(i for i, n in enumerate(left) if n)
    reached = {sizes[largest]: (None, largest)}  # fill -> (fill before, size added)
    for i in range(largest, len(sizes)):
        for _ in range(min(left[i] - (i == largest), capacity // sizes[i])):
            new = {f + sizes[i]: (f, i) for f in reached if f + sizes[i] <= capacity}
            new = {f: step for f, step in new.items() if f not in reached}
            if not new:
                break
            reached |= new
    used: dict[int, int] = {}
    fill = max(reached)
    while fill is not None:
        fill, i = reached[fill]
        used[i] = used.get(i, 0) + 1
    return used


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """The plan that needs the fewest sequences; see :func:`plan_grouped`."""
    plans = [plan_grouped(counts, capacity, groups, int(capacity * part)) for groups, part in GROUPINGS]
    return min(plans, key=lambda plan: (plan[:, 3] + plan[:, 4]).max(initial=0))


def plan_grouped(counts: dict[int, int], capacity: int, groups: int, small: int) -> np.ndarray:
    """Places for ``counts`` pieces of each length; lengths over ``small`` are grouped.

    Returns rows (length, first rank, pieces per sequence, first sequence,
    sequences, offset), sorted by length and rank: the pieces of that length
    from that rank on fill those sequences one after the other.
    """
    places: list[tuple[int, int, int, int, int, int]] = []
    rank = dict.fromkeys(counts, 0)
    open_runs: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences), sorted
    total = 0

    def place(length: int, each: int, first: int, many: int, offset: int) -> None:
        places.append((length, rank[length], each, first, many, offset))
        rank[length] += each * many

    large = [[n, counts[n]] for n in sorted(counts, reverse=True) if n > small and counts[n]]
    per_group = -(-sum(c for _, c in large) // groups) if large else 0
    sizes: list[int] = []
    members: list[list[list[int]]] = []  # of each group: [length, pieces left], longest first
    room = 0
    for length, count in large:
        while count:
            if not room:
                sizes.append(length)
                members.append([])
                room = per_group
            take = min(count, room)
            members[-1].append([length, take])
            count, room = count - take, room - take
    left = [sum(c for _, c in m) for m in members]
    while any(left):
        used = _configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in used.items())
        slots = [i for i, n in used.items() for _ in range(n)]
        while times:
            # A group that fills several slots has its pieces dealt out in blocks of one length.
            many = min(times, *(members[i][0][1] // used[i] or 1 for i in used))
            offset = 0
            for i in slots:
                length, there = members[i][0]
                step = min(many, there)
                many = step
            for i in slots:
                length = members[i][0][0]
                place(length, 1, total, many, offset)
                offset += length
                members[i][0][1] -= many
                left[i] -= many
                if not members[i][0][1]:
                    members[i].pop(0)
            insort(open_runs, (capacity - offset, total, many))
            total, times = total + many, times - many
    for length in sorted((n for n in counts if n <= small), reverse=True):
        count = counts[length]
        while count:
            at = bisect_left(open_runs, (length, -1, -1))
            if at == len(open_runs):
                each = min(count, capacity // length)
                many = count // each
                gap, first = capacity, total
                total += many
            else:
                gap, first, many = open_runs.pop(at)
                each = min(count, gap // length)
                if many > count // each:
                    insort(open_runs, (gap, first + count // each, many - count // each))
                    many = count // each
            place(length, each, first, many, capacity - gap)
            count -= each * many
            if gap - each * length:
                insort(open_runs, (gap - each * length, first, many))
    return np.array(sorted(places), np.int64).reshape(-1, 6)


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text", keep_encoder: bool = True) -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut what is longer than ``capacity``.

    With ``keep_encoder`` a worker keeps what it has merged for its next task, which
    saves time but holds memory while the worker is idle.  A missing or empty text is one piece that holds only ``end_id``.
    """
    def make():
        coder, end = (shared_encoder if keep_encoder else BytePairEncoder)(spec), np.array([end_id], "<u4").tobytes()

        def apply(texts):
            out = []
            for ids in coder.encode(texts):
                ids += end
                cut = [ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity)]
                out.append([{"piece": k, "start": k * capacity, "length": len(c) // 4,
                             "ids_crc32": zlib.crc32(c)} for k, c in enumerate(cut)])
            return {"pieces": out}
        return apply

    cut = text_column(
        make, "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    # explode() would filter on the pieces first and so tokenize every text twice.
    return (docs.select(F.col(id_col), cut(F.col(text_col))["pieces"].alias("pieces"))
            .select(id_col, F.explode_outer("pieces").alias("p")).select(id_col, "p.*"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Repeated rows each get a place of their own.  An empty table gives an empty
    result.  ``pieces`` is read several times, so it should be a stored table.
    """
    # A full piece is a sequence of its own and needs no rank, however many there are.
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    salt = F.pmod(F.xxhash64(*keys), F.lit(SALTS)).cast("int")
    salted = pieces.filter(F.col("length") < capacity).withColumn("_salt", salt)
    parts = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n")).toPandas()
    parts = parts.sort_values(["length", "_salt"])  # at most capacity x SALTS rows
    before = parts.groupby("length")["n"].cumsum() - parts["n"]
    part_key = (parts["length"] * SALTS + parts["_salt"]).to_numpy(np.int64)
    part_first = before.to_numpy(np.int64)
    counts = {int(k): int(v) for k, v in parts.groupby("length")["n"].sum().items()}
    plan = plan_packing(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length: pd.Series, part: pd.Series, nth: pd.Series) -> pd.DataFrame:
        size = length.to_numpy(np.int64)
        rank = part_first[np.searchsorted(part_key, size * SALTS + part.to_numpy(np.int64))]
        rank = rank + nth.to_numpy(np.int64) - 1
        span = np.int64(1) << 48  # more than the pieces of any length
        at = np.searchsorted(plan[:, 0] * span + plan[:, 1], size * span + rank, "right") - 1
        _, first_rank, each, first, _, offset = plan[at].T
        return pd.DataFrame({"sequence_id": first + (rank - first_rank) // each,
                             "offset": offset + (rank - first_rank) % each * size})

    # The spread column splits pieces of one length; ties in the keys are repeated rows.
    nth = F.expr(f"row_number() OVER (PARTITION BY length, _salt ORDER BY {', '.join(keys)})")
    placed = salted.withColumn("_place", locate("length", "_salt", nth))
    return placed.select(*pieces.columns, "_place.*").union(full)


def pack_documents(docs: DataFrame, spec: str, end_id: int = 1, capacity: int = CAPACITY,
                   keep_encoder: bool = True) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens."""
    pieces = token_pieces(docs, spec, end_id, capacity, keep_encoder=keep_encoder)
    return pack(stored(pieces, "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few training sequences of 4096 tokens as possible."""
    return pack_documents(documents(spark, base_dir), read_tokenizer("word_bpe_49k.json", tokenizer_dir))
