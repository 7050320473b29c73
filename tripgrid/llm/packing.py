"""Packing documents into few sequences of bounded length, by a grouping genetic algorithm.

A solution is a set of bins, one per sequence.  Crossover puts whole
well-filled bins of one solution into another, drops the other's bins that hold
a document twice, and best-fits the displaced documents into the rest.

Documents are dealt evenly to districts of bounded size.  For every district
several islands, separate rows that Spark may run anywhere, evolve solutions of
their own.  Between epochs each island receives its neighbour's elite.
Afterwards the documents of bins with room to spare are dealt and packed again
together, so that districts do not each leave a bin half empty.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, keep, on_batches, row_tuples, texts
from tripgrid.llm.token_ids import ID_BYTES, document_ids

CAPACITY = 2048
DISTRICT_DOCUMENTS = 2_000
ISLANDS, EPOCHS = 3, 2
POPULATION, GENERATIONS = 4, 6
# Bins with a larger share of free room are packed again across districts.
SPARE = 0.005
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
_ISLANDS = pa.schema([("district", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int32())), ("elite", pa.list_(pa.int32())), ("bins", pa.int32())])

Bin = tuple[int, ...]


def best_fit(items: Sequence[int], bins: list[Bin], lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put the items, longest first, into the fullest bin that has room, or else into a new one."""
    room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    with_room = 0
    for own in bins:
        free = capacity - sum(lengths[i] for i in own)
        room[free].append(list(own))
        with_room |= 1 << free
    for item in sorted(items, key=lambda i: -lengths[i]):
        need = lengths[item]
        fits = with_room >> need
        free = need + (fits & -fits).bit_length() - 1 if fits else capacity
        own = room[free].pop() if fits else []
        if fits and not room[free]:
            with_room ^= 1 << free
        own.append(item)
        room[free - need].append(own)
        with_room |= 1 << (free - need)
    return [tuple(own) for same in room for own in same]


def fitness(bins: list[Bin], lengths: Sequence[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equal numbers, more uneven ones, as they leave room where it can be used."""
    return -len(bins), sum((sum(lengths[i] for i in own) / capacity) ** 2 for own in bins)


def crossover(receiver: list[Bin], donor: list[Bin], lengths: Sequence[int], capacity: int, chance: random.Random) -> list[Bin]:
    """Inject a random run of the donor's fullest bins and best-fit what they displace."""
    fullest = sorted(donor, key=lambda own: -sum(lengths[i] for i in own))[: max(1, len(donor) // 2)]
    a, b = sorted(chance.randrange(len(fullest) + 1) for _ in range(2))
    injected = fullest[a : b + 1]
    inside = {i for own in injected for i in own}
    left = [own for own in receiver if inside.isdisjoint(own)]
    displaced = [i for own in receiver if not inside.isdisjoint(own) for i in own if i not in inside]
    return best_fit(displaced, injected + left, lengths, capacity)


def evolve(lengths: Sequence[int], elites: list[list[Bin]], capacity: int, seed: int) -> list[Bin]:
    """The best solution after some generations that start from the elites and from random partial orders."""
    chance, items = random.Random(seed), range(len(lengths))
    population = list(elites)
    while len(population) < POPULATION:
        first = chance.sample(items, len(items) // 4)
        bins = best_fit(first, [], lengths, capacity)
        population.append(best_fit(list(set(items).difference(first)), bins, lengths, capacity))
    least = -(-sum(lengths) // capacity)
    score = [fitness(bins, lengths, capacity) for bins in population]
    for _ in range(GENERATIONS):
        if -max(score)[0] <= least:
            break
        for _ in range(POPULATION):
            a, b = chance.sample(range(len(population)), 2)
            child = crossover(population[a], population[b], lengths, capacity, chance)
            worst = min(range(len(score)), key=score.__getitem__)
            if (own := fitness(child, lengths, capacity)) > score[worst]:
                population[worst], score[worst] = child, own
    return population[max(range(len(score)), key=score.__getitem__)]


def _numbered(bins: list[Bin], items: int) -> list[int]:
    """The bin number of every item."""
    out = [0] * items
    for number, own in enumerate(bins):
        for i in own:
            out[i] = number
    return out


def _bins(numbers: Sequence[int]) -> list[Bin]:
    own: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        own.setdefault(number, []).append(item)
    return [tuple(x) for x in own.values()]


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(item, length, sequence, free) for items (item, length) no longer than the capacity; ``sequence`` is a district and bin."""
    count = max(1, -(-items.count() // DISTRICT_DOCUMENTS))
    dealt = items.select(F.pmod(F.xxhash64("item"), F.lit(count)).alias("district"), F.struct("item", "length").alias("i"))
    # Items are distinct numbers, so every district gets about the same, bounded, number.
    districts = keep(dealt.groupBy("district").agg(F.sort_array(F.collect_list("i")).alias("items")))
    island = F.explode(F.array([F.lit(i) for i in range(ISLANDS)])).alias("island")
    none = F.array().cast("array<int>")
    islands = districts.select("district", island, F.col("items.length").cast("array<int>").alias("lengths"), none.alias("elite"), none.alias("migrant"))

    def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for district, number, lengths, *elites in row_tuples(batch):
                bins = evolve(lengths, [_bins(e) for e in elites if e], capacity, district * ISLANDS + number)
                yield as_batch(_ISLANDS, [(district, number, lengths, _numbered(bins, len(lengths)), len(bins))])

    # A fixed number: the rows are few and small but slow, so Spark would put them all in one task.
    tasks = min(count * ISLANDS, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for turn in range(EPOCHS):
        evolved = keep(on_batches(islands.repartition(tasks, "district", "island"), epoch, _ISLANDS))
        if turn < EPOCHS - 1:
            neighbour = evolved.select("district", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("elite").alias("migrant"))
            islands = evolved.drop("bins").join(neighbour, ["district", "island"])
    best = evolved.groupBy("district").agg(F.min_by("elite", F.struct("bins", "island")).alias("elite"))
    placed = districts.join(best, "district").select("district", F.explode(F.arrays_zip("items", "elite")).alias("p"))
    placed = placed.select(F.col("p.items.item"), F.col("p.items.length"), F.struct("district", F.col("p.elite").alias("bin")).alias("sequence"))
    filled = placed.groupBy("sequence").agg((F.lit(capacity) - F.sum("length")).alias("free"))
    return placed.join(filled, "sequence").select("item", "length", "sequence", "free")


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's ids, the end id included.

    Only documents longer than the capacity are cut; all their pieces but the first are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            coded = document_ids(batch.column(1).to_pylist(), tokenizer_file)
            for doc_id, ids in zip(batch.column(0).to_pylist(), coded, strict=True):
                total = len(ids) // ID_BYTES
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start * ID_BYTES : stop * ID_BYTES])))
                    start, stop = stop, stop + capacity
            yield as_batch(_PIECES, rows)

    return on_batches(texts(docs), cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``cut_documents`` with their place: sequence_id and offset.

    A null text is the end id alone.  Rows with equal or null ids are packed
    like any others.  An empty table gives no rows.
    """
    pieces = keep(cut_documents(docs, tokenizer_file, capacity).withColumn("item", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    first = keep(pack(pieces.where(F.col("length") < capacity).select("item", "length"), capacity))
    loose = F.col("free") > SPARE * capacity
    again = pack(first.where(loose).select("item", "length"), capacity)

    def numbered(packed: DataFrame, turn: int) -> DataFrame:
        """Offsets run in the order of items; a sequence holds at most ``capacity`` items."""
        number = F.shiftleft(F.col("sequence.district"), 20) + F.shiftleft(F.col("sequence.bin").cast("bigint"), 1) + turn
        before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
        own = packed.select("item", "length", number.alias("sequence_id"))
        return own.select("item", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))

    places = full.unionByName(numbered(first.where(~loose), 0)).unionByName(numbered(again, 1))
    return pieces.join(places, "item").select(*_PIECES.names, "sequence_id", "offset")
