"""Compare the members of shared buckets pair by pair, each pair once.

Similarity joins put items into buckets so that similar items meet in some.
Two items usually meet in several buckets; they are compared in the one with
the smallest number that they share. Items without such a pair in a bucket are
dropped from it before their data is fetched. A large bucket is divided into
tiles of bounded size, so no task holds a whole one. Pairs are never written
out: each tile returns per item the number of links and one link of a spanning
forest, which keeps what is connected connected.

Members may bring a sketch, a short form of their data that shows which pairs
cannot be similar. Those without a possible partner are then dropped before
anything else is fetched for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.plans import storage

TILE = 512
KEYS = ["bucket", "low", "high"]


def linked_items(
    spark: SparkSession,
    members: DataFrame,
    data_of: Callable[[DataFrame], DataFrame],
    similar: Callable[[pa.Table], np.ndarray],
    tile: int = TILE,
) -> DataFrame:
    """item, links and other: per tile the copies it links to, and one linked item (NULL at a root).

    ``members`` has the distinct (bucket, item) pairs of buckets with more than one
    member, and how many that are as ``n``. ``data_of`` gets the distinct
    items that are to be compared and returns for each its ``copies`` and the
    columns from which ``similar`` marks the similar pairs.
    """
    folder = storage.new_run_folder(spark, "bucket_join")
    members = storage.write_and_read(spark, members, f"{folder}/members")
    placed = _in_tiles(members.join(_buckets_of(members), "item"), tile, "buckets")
    schema = "bucket long, low int, high int, own int, item long, buckets array<long>"
    needed = storage.write_and_read(spark, _by_tile(placed).mapInArrow(_first_meetings, schema), f"{folder}/needed")
    data = data_of(needed.select("item").distinct())
    return _by_tile(needed.join(data, "item")).mapInArrow(_links(similar), "item long, links long, other long")


def linked_by_sketch(
    spark: SparkSession,
    members: DataFrame,
    data_of: Callable[[DataFrame], DataFrame],
    possible: Callable[[pa.Table], np.ndarray],
    similar: Callable[[pa.Table], np.ndarray],
    tile: int = TILE,
) -> DataFrame:
    """Like ``linked_items``, for members (bucket, item, sketch).

    ``possible`` marks from the sketches the pairs that may be similar, and must
    mark all that are. Lists of buckets and data are fetched only for members
    that have such a partner in their tile.
    """
    folder = storage.new_run_folder(spark, "bucket_join")
    large = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile)
    large = storage.write_and_read(spark, large, f"{folder}/large")
    placed = _in_tiles(members.join(large, "bucket", "left").withColumn("n", F.coalesce("n", F.lit(1))), tile, "sketch")
    schema = "bucket long, low int, high int, own int, item long"
    paired = _by_tile(placed).mapInArrow(_with_partner(possible), schema).distinct()
    paired = storage.write_and_read(spark, paired, f"{folder}/paired")
    data = data_of(paired.select("item").distinct()).join(_buckets_of(paired), "item")
    return _by_tile(paired.join(data, "item")).mapInArrow(_links(similar), "item long, links long, other long")


def _buckets_of(members: DataFrame) -> DataFrame:
    return members.groupBy("item").agg(F.array_sort(F.collect_set("bucket")).alias("buckets"))


def _in_tiles(members: DataFrame, tile: int, carried: str) -> DataFrame:
    """Members of buckets of ``n``, once for every tile of their bucket that they take part in."""
    tiles = F.ceil(F.col("n") / tile)
    own = F.pmod(F.xxhash64("item"), tiles).cast("int")
    return members.select(
        "bucket", "item", carried, own.alias("own"), F.explode(F.sequence(F.lit(0), tiles.cast("int") - 1)).alias("met")
    ).select("bucket", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "item", carried)


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*KEYS).sortWithinPartitions(*KEYS)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal keys, from batches sorted by them."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table.column(k).to_numpy() for k in keys], 1)
        cuts = np.r_[0, np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1, len(values)]
        if waiting and tuple(values[0]) != last:
            yield pa.concat_tables(waiting).combine_chunks()
            waiting = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            waiting.append(table.slice(a, b - a))
            if b < len(values):
                yield pa.concat_tables(waiting).combine_chunks()
                waiting = []
        last = tuple(values[-1])
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element of a list column."""
    values = table.column(column).combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    row = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy(zero_copy_only=False))
    return row, values.flatten().to_numpy(zero_copy_only=False)


def shared_counts(row: np.ndarray, value: np.ndarray, rows: int, part: int = 1 << 13) -> np.ndarray:
    """How many values each pair of rows has in common. No value may repeat within a row."""
    _, column, times = np.unique(value, return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], column[times[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    total = np.zeros((rows, rows), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column.max(initial=-1)) + 1, part):
        a, b = np.searchsorted(column, [start, start + part])
        has = np.zeros((rows, min(part, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        total += has @ has.T
    return total


def meets_here_first(table: pa.Table) -> np.ndarray:
    """Which pairs of a tile belong to it and share no bucket with a smaller number."""
    n = table.num_rows
    row, bucket = lists(table, "buckets")
    smaller = bucket < table.column("bucket")[0].as_py()
    return (shared_counts(row[smaller], bucket[smaller], n) == 0) & belongs_here(table)


def belongs_here(table: pa.Table) -> np.ndarray:
    """Which pairs of a tile are to be compared in it: two parts of a bucket meet in a tile of their own."""
    n = table.num_rows
    if table.column("low")[0] != table.column("high")[0]:
        own = table.column("own").to_numpy()
        return own[:, None] != own[None, :]
    return ~np.eye(n, dtype=bool)


def _with_partner(possible: Callable[[pa.Table], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, KEYS):
            if table.num_rows > 1:
                partner = (possible(table) & belongs_here(table)).any(1)
                yield from table.drop_columns("sketch").filter(pa.array(partner)).to_batches()

    return run


def _first_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, KEYS):
        if table.num_rows > 1:
            needed = meets_here_first(table).any(1)
            yield from table.filter(pa.array(needed)).to_batches()


def forest(linked: np.ndarray) -> np.ndarray:
    """A linked neighbour for each row, -1 at one root of every connected group."""
    parent, open_ = np.full(len(linked), -1), linked.any(1)
    while open_.any():
        front = np.array([int(open_.argmax())])
        open_[front] = False
        while len(front):
            reached = linked[front] & open_
            new = np.flatnonzero(reached.any(0))
            parent[new] = front[reached[:, new].argmax(0)]
            open_[new] = False
            front = new
    return parent


def _links(similar: Callable[[pa.Table], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for table in sorted_groups(batches, KEYS):
            if table.num_rows < 2:
                continue
            linked = similar(table) & meets_here_first(table)
            hit = np.flatnonzero(linked.any(1))
            if len(hit):
                item, copies = table.column("item").to_numpy(), table.column("copies").to_numpy()
                parent = forest(linked)
                found.append((item[hit], linked[hit] @ copies, np.where(parent[hit] < 0, item[hit], item[parent[hit]])))
            if len(found) > 1000:
                yield _link_rows(found)
                found = []
        if found:
            yield _link_rows(found)

    return run


def _link_rows(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    item, links, other = map(np.concatenate, zip(*found))
    return pa.record_batch(
        [pa.array(item), pa.array(links.astype(np.int64)), pa.array(other, mask=other == item)], ["item", "links", "other"]
    )
