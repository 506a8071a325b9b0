"""The chord-diagram layout as window operators over weight-matrix rows.

Input rows are ``(key, i, vector)``: row ``i`` of a square weight matrix, ``W[i][j]
= vector[j]``. After validation every step is a window partitioned by the matrix
key (or by a finer key that contains it), so a whole layout costs one hash
exchange on the key, and no step joins a table to itself:

* node strength ``s(i)`` is computed inside the row;
* the total and the running sum before node ``i`` are windows over the matrix;
* cells come from ``posexplode(vector)``; each row orders its cells by
  ``pos(i, j) = (i - 1 - j) mod n`` (itself last) and takes a running sum in
  that order for its segment offsets;
* a cell meets its reverse cell in a window over the unordered pair, which gives
  the chord's two directions and both segments without a self-join;
* chords are ranked by the mean of both directions in a window over the matrix.

Sums of weights stay exact integers and are multiplied by the scale ``k`` last.
Padding defaults to ``min(0.15, pi / n)`` so that large graphs keep a positive
scale; a matrix whose total is 0 has null angles and no chords.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PADDING = 0.15  # radians between node arcs, as drawn on the page
TAU = 2 * math.pi


def padding_column(n: Column, padding: float | Column | None = None) -> Column:
    """Gap after each node: ``min(0.15, pi/n)`` by default, else the given value.

    A given padding that leaves no room for the arcs (``padding * n >= 2 pi``) is an error.
    """
    if padding is None:
        return F.least(F.lit(DEFAULT_PADDING), F.pi() / n)
    given = padding if isinstance(padding, Column) else F.lit(float(padding))
    return F.when(given * n >= TAU, F.raise_error(F.lit("padding * n must be below 2 pi"))).otherwise(given)


def validate_rows(rows: DataFrame, key: str = "matrix_id") -> tuple[DataFrame, DataFrame]:
    """Split matrix rows into valid matrices (with their size ``n``) and a quarantine.

    A matrix is valid when, after dropping exact repeated rows, its rows are
    exactly ``0..n-1`` (``n`` their count) and each vector has ``n`` non-null,
    non-negative elements. The quarantine has one row per invalid matrix and the
    first rule it breaks. Every check is a window over the matrix, so validation
    and the layout that follows share one hash exchange on the key; a matrix
    has at most a few dozen rows.
    """
    copies = Window.partitionBy(key, "i", "vector").orderBy("i")
    unique = rows.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
    whole = Window.partitionBy(key)
    n = F.count(F.lit(1)).over(whole)
    checked = unique.select(
        key,
        F.col("i").cast("int").alias("i"),
        "vector",
        n.alias("n_rows"),
        F.size(F.collect_set("i").over(whole)).alias("n_distinct"),
        F.min("i").over(whole).alias("min_i"),
        F.max("i").over(whole).alias("max_i"),
        F.min(F.size("vector")).over(whole).alias("min_len"),
        F.max(F.size("vector")).over(whole).alias("max_len"),
        F.max(F.exists("vector", lambda x: x.isNull()).cast("int")).over(whole).alias("any_null"),
        F.max(F.exists("vector", lambda x: x < 0).cast("int")).over(whole).alias("any_negative"),
    )
    rows_n = F.col("n_rows")
    reason = (
        F.when(F.col("n_distinct") < rows_n, F.lit("repeated_row_index"))
        .when((F.col("min_i") != 0) | (F.col("max_i") != rows_n - 1), F.lit("missing_row"))
        .when((F.col("min_len") != rows_n) | (F.col("max_len") != rows_n), F.lit("ragged_row"))
        .when(F.col("any_null") > 0, F.lit("null_element"))
        .when(F.col("any_negative") > 0, F.lit("negative_element"))
    )
    checked = checked.withColumn("reason", reason).withColumn("n", rows_n.cast("int"))
    valid = checked.filter(F.col("reason").isNull()).select(key, "i", "vector", "n")
    quarantine = checked.filter(F.col("reason").isNotNull()).select(key, "n", "reason").distinct()
    return valid, quarantine


def row_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0).cast("long"), lambda acc, x: acc + x)


def node_strength(valid: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Weighted degree of every node: its row sum, self-loop included."""
    return valid.select(key, "i", row_sum(F.col("vector")).alias("value"))


def graph_scale(valid: DataFrame, key: str = "matrix_id", padding: float | Column | None = None) -> DataFrame:
    """Per matrix: node count, total weight, padding and radians per unit weight."""
    totals = valid.groupBy(key).agg(F.first("n").alias("n"), F.sum(row_sum(F.col("vector"))).alias("total"))
    p = padding_column(F.col("n"), padding)
    return totals.select(
        key,
        F.col("n").cast("int").alias("n"),
        F.col("total").cast("long").alias("total"),
        p.cast("double").alias("padding"),
        F.try_divide(F.lit(TAU) - p * F.col("n"), F.col("total")).cast("double").alias("k"),
    )


def group_intervals(valid: DataFrame, key: str = "matrix_id", padding: float | Column | None = None) -> DataFrame:
    """Each node's arc, in index order, with the gap after it.

    Adds ``s`` (the row sum), ``total``, ``p``, ``k``, ``start_angle`` and ``end_angle``.
    """
    whole = Window.partitionBy(key)
    before = Window.partitionBy(key).orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    s = row_sum(F.col("vector"))
    out = (
        valid.withColumn("s", s)
        .withColumn("total", F.sum("s").over(whole))
        .withColumn("before", F.coalesce(F.sum("s").over(before), F.lit(0).cast("long")))
        .withColumn("p", padding_column(F.col("n"), padding))
    )
    k = F.try_divide(F.lit(TAU) - F.col("p") * F.col("n"), F.col("total"))
    start = F.col("k") * F.col("before") + F.col("p") * F.col("i")
    return (
        out.withColumn("k", k)
        .withColumn("start_angle", F.when(F.col("k").isNotNull(), start))
        .withColumn("end_angle", F.col("start_angle") + F.col("k") * F.col("s"))
    )


def neighbor_order(valid: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Every cell with ``pos(i, j) = (i - 1 - j) mod n``: i-1 down to 0, then n-1 down to i."""
    cells = valid.select(key, "i", "n", F.posexplode("vector").alias("j", "value"))
    return cells.select(
        key,
        "i",
        F.col("j").cast("int").alias("j"),
        F.pmod(F.col("i") - 1 - F.col("j"), F.col("n")).cast("int").alias("pos"),
        "value",
    )


def nonzero_cells(valid: DataFrame, key: str = "matrix_id") -> DataFrame:
    """The sparse cells of a matrix: one row per non-zero ``W[i][j]``, diagonal included."""
    cells = valid.select(key, "i", F.posexplode("vector").alias("j", "value"))
    return cells.filter(F.col("value") != 0).select(key, "i", F.col("j").cast("int").alias("j"), "value")


def layout_cells(valid: DataFrame, key: str = "matrix_id", padding: float | Column | None = None) -> DataFrame:
    """All cells with their segment interval, reverse value and pair context.

    Columns: key, i, j, pos, value, k, start_angle, end_angle (of the segment),
    and over the unordered pair (lo, hi): v_lo_hi, v_hi_lo and both segments.
    """
    groups = group_intervals(valid, key, padding)
    cells = groups.select(
        key, "i", "n", "k", F.col("start_angle").alias("group_start"), F.posexplode("vector").alias("j", "value")
    ).withColumn("pos", F.pmod(F.col("i") - 1 - F.col("j"), F.col("n")).cast("int"))
    in_row = Window.partitionBy(key, "i").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("value").over(in_row), F.lit(0).cast("long"))
    cells = (
        cells.withColumn("j", F.col("j").cast("int"))
        .withColumn("start_angle", F.col("group_start") + F.col("k") * offset)
        .withColumn("end_angle", F.col("start_angle") + F.col("k") * F.col("value"))
        .withColumn("lo", F.least("i", "j"))
        .withColumn("hi", F.greatest("i", "j"))
    )
    pair = (
        Window.partitionBy(key, "lo", "hi")
        .orderBy("i")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Ordered by i, the first row of a pair is the cell (lo, hi) and the last is (hi, lo);
    # a diagonal cell is both.
    for name, col in (("v_lo_hi", "value"), ("lo_start", "start_angle"), ("lo_end", "end_angle")):
        cells = cells.withColumn(name, F.first(col).over(pair))
    for name, col in (("v_hi_lo", "value"), ("hi_start", "start_angle"), ("hi_end", "end_angle")):
        cells = cells.withColumn(name, F.last(col).over(pair))
    return cells


def segment_intervals(valid: DataFrame, key: str = "matrix_id", padding: float | Column | None = None) -> DataFrame:
    """Segments of cells that carry weight in either direction, for matrices with weight."""
    cells = layout_cells(valid, key, padding)
    live = (F.col("v_lo_hi") > 0) | (F.col("v_hi_lo") > 0)
    return cells.filter(live & F.col("k").isNotNull()).select(
        key, "i", "j", "pos", "value", "start_angle", "end_angle"
    )


def pair_reciprocals(valid: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Every pair ``i <= j`` with both directions; a diagonal cell pairs with itself."""
    cells = neighbor_order(valid, key).withColumn("lo", F.least("i", "j")).withColumn("hi", F.greatest("i", "j"))
    return cells.groupBy(key, "lo", "hi").agg(
        F.max(F.when(F.col("i") == F.col("lo"), F.col("value"))).alias("v_ij"),
        F.max(F.when(F.col("i") == F.col("hi"), F.col("value"))).alias("v_ji"),
    ).select(key, F.col("lo").alias("i"), F.col("hi").alias("j"), "v_ij", "v_ji")


def drop_empty_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with weight in at least one direction: the chords."""
    return pairs.filter((F.col("v_ij") != 0) | (F.col("v_ji") != 0))


def orient_pairs(pairs: DataFrame, key: str = "matrix_id") -> DataFrame:
    """The heavier direction is the source; on a tie the lower index is."""
    swap = F.col("v_ij") < F.col("v_ji")
    return pairs.select(
        key,
        F.col("i").alias("lo"),
        F.col("j").alias("hi"),
        F.when(swap, F.col("j")).otherwise(F.col("i")).alias("source_idx"),
        F.when(swap, F.col("i")).otherwise(F.col("j")).alias("target_idx"),
        F.when(swap, F.col("v_ji")).otherwise(F.col("v_ij")).alias("source_value"),
        F.when(swap, F.col("v_ij")).otherwise(F.col("v_ji")).alias("target_value"),
    )


def chord_rank_column(key: str, order: str | Column | None = "desc") -> Column:
    """Rank of a chord in its matrix, ties by (lo, hi).

    ``desc`` and ``asc`` order by the mean value, a column orders by itself (as in
    ``F.col("source_value").desc()``), and None keeps index order.
    """
    named = {"desc": F.col("mean_value").desc(), "asc": F.col("mean_value").asc()}
    if isinstance(order, str) and order not in named:
        raise ValueError(f"unknown chord order {order!r}: give 'desc', 'asc', a column or None")
    first = [] if order is None else [named[order] if isinstance(order, str) else order]
    keys = [*first, F.col("lo"), F.col("hi")]
    return F.row_number().over(Window.partitionBy(key).orderBy(*keys)).cast("int")


def rank_chords(oriented: DataFrame, key: str = "matrix_id", order: str | Column | None = "desc") -> DataFrame:
    ranked = oriented.withColumn(
        "mean_value", ((F.col("source_value") + F.col("target_value")) / 2).cast("double")
    )
    return ranked.select(key, "lo", "hi", "mean_value", chord_rank_column(key, order).alias("chord_rank"))


def chords(valid: DataFrame, key: str = "matrix_id", padding: float | Column | None = None, order: str | Column | None = "desc") -> DataFrame:
    """The ranked chords of every matrix with both segment intervals."""
    cells = layout_cells(valid, key, padding)
    heads = cells.filter(
        (F.col("i") == F.col("lo")) & ((F.col("v_lo_hi") > 0) | (F.col("v_hi_lo") > 0)) & F.col("k").isNotNull()
    )
    swap = F.col("v_lo_hi") < F.col("v_hi_lo")

    def pick(if_swapped: str, otherwise: str) -> Column:
        return F.when(swap, F.col(if_swapped)).otherwise(F.col(otherwise))

    oriented = heads.select(
        key,
        "lo",
        "hi",
        pick("hi", "lo").alias("source_idx"),
        pick("lo", "hi").alias("target_idx"),
        pick("v_hi_lo", "v_lo_hi").alias("source_value"),
        pick("v_lo_hi", "v_hi_lo").alias("target_value"),
        pick("hi_start", "lo_start").alias("source_start"),
        pick("hi_end", "lo_end").alias("source_end"),
        pick("lo_start", "hi_start").alias("target_start"),
        pick("lo_end", "hi_end").alias("target_end"),
    ).withColumn("mean_value", ((F.col("source_value") + F.col("target_value")) / 2).cast("double"))
    return oriented.select(
        key,
        chord_rank_column(key, order).alias("chord_rank"),
        "source_idx",
        "target_idx",
        "source_value",
        "target_value",
        "mean_value",
        "source_start",
        "source_end",
        "target_start",
        "target_end",
    )
