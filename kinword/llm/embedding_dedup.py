"""Near-duplicate embeddings by lattice hashing.

A random projection brings a direction down to eight dimensions, where it is
rounded to the nearest point of the E8 lattice, the densest packing of eight
dimensions. Vectors with a small angle often share a lattice point, or lie in
cells next to each other, so every vector visits the nearest other cells too.
Several tables with projections of their own raise the share of near pairs that
meet. Pairs that meet are compared by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.functions.runs import whole_runs
from kinword.operators.components import component_roots
from kinword.session import cut_lineage
from kinword.sources.tables import read_table, with_parallelism

LEAST_COSINE = 0.95
TABLES = 6
#: Neighbouring cells that a vector visits in each table beside its own.
VISITS = 2
#: Length of a unit vector before rounding, against lattice points 1.41 apart.
SCALE = 3.0
#: Rows of a cell that are compared with the whole cell at a time.
BLOCK = 512
#: Rows of a cell from which on it is split over several tasks.
CELL_ROWS = 4096


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Twice the nearest lattice point of every row (so all are integers).

    E8 is the points of whole or of half-odd numbers whose sum is even. Each
    kind is rounded by itself; an odd sum is mended at the coordinate where
    the other direction costs least; the nearer of the two results wins.
    """
    best, cost = None, None
    for shift in (0.0, 0.5):
        y = x - shift
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(1)
        rows = np.arange(len(x))
        odd = near.sum(1) % 2 != 0
        near[rows[odd], worst[odd]] += np.where(off[rows[odd], worst[odd]] >= 0, 1, -1)
        near += shift
        distance = ((x - near) ** 2).sum(1)
        if best is None:
            best, cost = near, distance
        else:
            best = np.where((distance < cost)[:, None], near, best)
    return np.rint(2 * best).astype(np.int64)


def _projections(dimensions: int, tables: int) -> np.ndarray:
    return np.random.default_rng([8, dimensions]).normal(0, SCALE / np.sqrt(8), (tables, dimensions, 8))


def lattice_cells(unit: np.ndarray, tables: int = TABLES, visits: int = VISITS) -> np.ndarray:
    """Hashed cells of every row, ``(rows, tables, 1 + visits)``, its own first.

    The cells visited are those met by going on from the own lattice point
    through the vector's place, where the nearest borders lie.
    """
    odd = np.random.default_rng(88).integers(1, 1 << 62, 8, np.int64) | 1
    cells = np.zeros((len(unit), tables, 1 + visits), np.int64)
    for table, projection in enumerate(_projections(unit.shape[1], tables)):
        x = unit @ projection
        own = nearest_e8(x)
        off = x - own / 2
        # Of the cells around, those whose border is nearest: moving two
        # coordinates by one each reaches a neighbour.
        order = np.argsort(-np.abs(off), axis=1)
        step = np.where(off >= 0, 2, -2)
        rows = np.arange(len(x))
        points = [own]
        for second in range(1, 1 + visits):
            other = own.copy()
            for column in (order[:, 0], order[:, second]):
                other[rows, column] += step[rows, column]
            points.append(other)
        for k, point in enumerate(points):
            h = (point * odd).sum(1)
            h ^= h >> 29
            cells[:, table, k] = h * odd[0] + table
    return cells


def _pairs_meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of cell lists, per table and way to meet, the shared cell.

    The ways are: both own cells, and the own cell of one that the other
    visits. Where they do not meet the entry is the largest number.
    """
    own_a, own_b = a[:, :, :1], b[:, :, :1]
    none = np.iinfo(np.int64).max
    ways = [
        np.where(own_a == own_b, own_a, none),
        np.where(a[:, :, 1:] == own_b, own_b, none),
        np.where(b[:, :, 1:] == own_a, own_a, none),
    ]
    return np.concatenate(ways, 2).reshape(len(a), -1).min(1)


def _compare_cell(
    cell: int,
    ids: np.ndarray,
    copies: np.ndarray,
    unit: np.ndarray,
    cells: np.ndarray,
    own: np.ndarray,
    part: np.ndarray,
    across: bool,
    least: float,
):
    """Links found in one cell: ``(id, links, root)`` for the rows that have any.

    A pair counts only in the first of all cells where it meets. ``root`` joins
    the linked rows of the cell with one another. With ``across``, for two parts of
    a crowded cell, rows are compared across the parts only.
    """
    links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for start in range(0, len(ids), BLOCK):
        rows = slice(start, start + BLOCK)
        near = unit[rows] @ unit[start:].T >= least
        i, j = np.nonzero(np.triu(near, 1))
        i, j = i + start, j + start
        met = own[i] | own[j]
        if across:
            met &= part[i] != part[j]
        i, j = i[met], j[met]
        for a in range(0, len(i), 1 << 15):
            left, right = i[a : a + (1 << 15)], j[a : a + (1 << 15)]
            first = _pairs_meet(cells[left], cells[right]) == cell
            links += np.bincount(left[first], copies[right[first]], len(ids)).astype(np.int64)
            links += np.bincount(right[first], copies[left[first]], len(ids)).astype(np.int64)
        # One link to every group already joined is enough for each row.
        found, begins = np.unique(i, return_index=True)
        for row, partners in zip(found.tolist(), np.split(j, begins[1:])):
            for other in np.unique(root[partners]).tolist():
                x, y = top(row), top(other)
                root[max(x, y)] = min(x, y)
    tops = np.array([top(k) for k in range(len(ids))], np.int64)
    some = (links > 0) | (tops != np.arange(len(ids)))
    return ids[some], links[some], ids[tops[some]]


def _spread_cells(placed: DataFrame, cell_rows: int) -> DataFrame:
    """One row per vector and cell (``cell, own, low, high, part``), from ``cells``.

    A cell of more than about ``cell_rows`` vectors is cut into parts, and every two
    parts, ``low`` and ``high``, meet in a task of their own. Sizes are looked up with
    bare cell numbers, so no vector travels for that.
    """
    bare = placed.select("h", F.posexplode("cells").alias("place", "cell"))
    crowded = bare.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("parts")).where("parts > 1")
    split = bare.join(crowded, "cell").groupBy("h").agg(F.map_from_entries(F.collect_list(F.struct("place", "parts"))).alias("split"))
    parts = F.coalesce(F.try_element_at("split", F.col("place")), F.lit(1))
    return (
        placed.join(split, "h", "left")
        .select("h", "copies", "v", "cells", "split", F.posexplode("cells").alias("place", "cell"))
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("h"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("h", "copies", "v", "cells", "place", "cell", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )


def embedding_links(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES, visits: int = VISITS, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers). Two
    vectors are linked if they are found and their cosine is at least
    ``least_cosine``. Equal vectors are always linked; they are compared with the
    others once for all. Vectors that are null, empty, zero or hold a null or
    non-finite number are linked with nothing. Vectors of different lengths
    are never linked. A repeated ``vec_id`` counts as one more vector; a null one
    never names a component.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (
        (F.size("embedding") > 0)
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    # -0.0 + 0.0 is 0.0: equal vectors become equal arrays.
    given = cut_lineage(
        vectors.select(
            F.col("vec_id").cast("bigint").alias("vec_id"),
            F.when(usable, F.transform(numbers, lambda x: x + F.lit(0.0))).alias("v"),
        )
    )
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        given.where(F.col("v").isNotNull())
        .groupBy(F.xxhash64("v").alias("h"), "v")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("h", "v", "first", "copies")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length))
                for a in range(0, len(some), 1000):
                    rows = some.slice(a, 1000)
                    unit = _unit(rows.column("v"), int(length))
                    cells = lattice_cells(unit, tables, visits) ^ int(length)
                    flat = pa.array(cells.reshape(-1))
                    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (tables * (1 + visits)))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(ends, flat)], [*rows.schema.names, "cells"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_runs(batches, ["cell", "low", "high"]):
            for a, b in zip(cuts, cuts[1:]):
                if b - a < 2:
                    continue
                cell = table.slice(a, b - a).combine_chunks()
                all_lengths = pc.list_value_length(cell["v"]).to_numpy()
                # Vectors of several lengths may meet in a cell by its number.
                for length in np.unique(all_lengths):
                    rows = cell.filter(pa.array(all_lengths == length)).combine_chunks()
                    own = rows["place"].to_numpy() % (1 + visits) == 0
                    if len(rows) < 2 or not own.any():
                        continue
                    ids, links, roots = _compare_cell(
                        rows["cell"][0].as_py(),
                        rows["h"].to_numpy(),
                        rows["copies"].to_numpy(),
                        _unit(rows["v"].combine_chunks(), int(length)),
                        rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(rows), tables, 1 + visits),
                        own,
                        rows["part"].to_numpy(),
                        rows["low"][0].as_py() != rows["high"][0].as_py(),
                        least_cosine,
                    )
                    if len(ids):
                        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots)], ["h", "links", "root"])

    groups = cut_lineage(groups.mapInArrow(place, "h bigint, v array<double>, first bigint, copies bigint, cells array<bigint>"))
    found = cut_lineage(
        _spread_cells(groups, cell_rows)
        .repartition(parts, "cell", "low", "high")
        .sortWithinPartitions("cell", "low", "high")
        .mapInArrow(compare, "h bigint, links bigint, root bigint")
    )
    links = found.groupBy("h").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select(F.col("h").alias("u"), F.col("root").alias("v"))).withColumnRenamed("u", "h")
    joined = (
        groups.select("h", "first", "copies").join(links, "h", "left").join(roots, "h", "left").withColumn("root", F.coalesce("root", "h"))
    )
    names = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    known = joined.join(names, "root").select("h", "copies", "links", "component_id")
    return given.select("vec_id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("h")).join(known, "h", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _unit(vectors: pa.Array, length: int) -> np.ndarray:
    """Rows of length one. Very large numbers are brought down first."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return embedding_links(with_parallelism(read_table(spark, folder, "embeddings")))
