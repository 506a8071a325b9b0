"""Chord diagrams as SVG, put together from text pieces made by Spark columns.

Every node and chord of a laid-out graph becomes one piece of SVG where it lies; a graph's
pieces are then joined in drawing order. A graph that leaves room for its gaps has at most
a few dozen nodes, which bounds the size of a drawing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetto.operators import layout as lay

#: The page's full-size drawing, in pixels.
SIZE = 700
CENTRE = (350, 415)
RADIUS = 208
RING = (1.01 * RADIUS, 1.07 * RADIUS)
NAME_RADIUS = 1.12 * RADIUS
COLOURS = ("#301E1E", "#083E77", "#342350", "#567235", "#8B161C", "#DF7C00")
CHORD_OPACITY = 0.8

GRADIENTS, CHORDS, NODES = range(3)


def fits(n: Column, padding: float = lay.DEFAULT_PADDING) -> Column:
    """Whether the gaps of n nodes leave room for their arcs."""
    return n * padding < lay.TAU


def colour(idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in COLOURS]), idx % len(COLOURS) + 1)


def point(angle: Column, radius: float = RADIUS) -> tuple[Column, Column]:
    """Where an angle, clockwise from the top, lies on a circle around the drawing's centre."""
    turned = angle - math.pi / 2
    return CENTRE[0] + radius * F.cos(turned), CENTRE[1] + radius * F.sin(turned)


def _at(angle: Column, radius: float = RADIUS) -> Column:
    return F.format_string("%.3f %.3f", *point(angle, radius))


def _along(start: Column, end: Column, radius: float = RADIUS, back: bool = False) -> Column:
    """An arc from one angle to another, from wherever the path is; back draws from the end to the start."""
    wide = F.when(end - start > math.pi, 1).otherwise(0)
    to = _at(start if back else end, radius)
    return F.concat(F.lit(f" A{radius:.3f} {radius:.3f} 0 "), wide.cast("string"), F.lit(" 0 " if back else " 1 "), to)


def _text(value: Column) -> Column:
    """Text as it stands in XML; characters that XML cannot hold are left out."""
    clean = F.regexp_replace(F.coalesce(value, F.lit("")), r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]", "")
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        clean = F.replace(clean, F.lit(mark), F.lit(name))
    return clean


def placed_chords(chords: DataFrame) -> DataFrame:
    """Chords with what their drawing needs: gradient, colours and the middle points of both segments."""
    source, target = (point((F.col(f"{end}_start") + F.col(f"{end}_end")) / 2) for end in ("source", "target"))
    return chords.withColumns(
        {
            "gradient_id": F.concat_ws("-", F.lit("linkGrad"), F.col("source_idx"), F.col("target_idx")),
            "source_color": colour(F.col("source_idx")),
            "target_color": colour(F.col("target_idx")),
            "x1": source[0],
            "y1": source[1],
            "x2": target[0],
            "y2": target[1],
        }
    )


def _gradient() -> Column:
    line = F.format_string(
        '<linearGradient id="%s" gradientUnits="userSpaceOnUse" x1="%.3f" y1="%.3f" x2="%.3f" y2="%.3f">'
        '<stop offset="0%%" stop-color="%s"/><stop offset="100%%" stop-color="%s"/></linearGradient>',
        *[F.col(c) for c in ("gradient_id", "x1", "y1", "x2", "y2", "source_color", "target_color")],
    )
    return line


def _ribbon() -> Column:
    source, target = ((F.col(f"{end}_start"), F.col(f"{end}_end")) for end in ("source", "target"))
    bend = F.lit(f" Q{CENTRE[0]} {CENTRE[1]} ")
    path = F.concat(F.lit("M"), _at(source[0]), _along(*source), bend, _at(target[0]), _along(*target), bend, _at(source[0]))
    return F.concat(F.lit('<path class="chord" fill="url(#'), F.col("gradient_id"), F.lit(')" d="'), path, F.lit('Z"/>'))


def _node() -> Column:
    start, end = F.col("start"), F.col("end")
    inner, outer = RING
    ring = F.concat(
        F.lit("M"), _at(start, outer), _along(start, end, outer), F.lit(" L"), _at(end, inner), _along(start, end, inner, back=True)
    )
    middle = (start + end) / 2
    anchor = F.when(F.sin(middle) < 0, "end").otherwise("start")
    name = F.format_string('<text x="%.3f" y="%.3f" text-anchor="%s">', *point(middle, NAME_RADIUS), anchor)
    return F.concat(
        F.lit('<g class="group"><path fill="'), colour(F.col("i")), F.lit('" d="'), ring, F.lit('Z"/>'), name, _text(F.col("name")), F.lit("</text></g>")
    )


def drawings(rows: DataFrame, names: DataFrame, chords: DataFrame, padding: float = lay.DEFAULT_PADDING) -> DataFrame:
    """One SVG document per graph: (graph_id, svg).

    rows are the valid matrix rows of graphs that fit, names their nodes (graph_id, idx,
    name), chords the result of placed_chords; lower ranks are drawn first and lie below.
    Nodes of a graph without any weight have a name but no arc.
    """
    groups = lay.group_intervals(rows, "graph_id", padding)
    start = F.coalesce("start_angle", F.col("i") * padding)
    arcs = groups.select("graph_id", "i", start.alias("start"), F.coalesce("end_angle", start).alias("end"))
    nodes = arcs.join(names.select("graph_id", F.col("idx").alias("i"), "name"), ["graph_id", "i"])

    def piece(df: DataFrame, layer: int, place: str, text: Column) -> DataFrame:
        return df.select("graph_id", F.struct(F.lit(layer).alias("layer"), F.col(place).alias("place"), text.alias("text")).alias("piece"))

    pieces = piece(nodes, NODES, "i", _node())
    for layer, text in ((GRADIENTS, _gradient()), (CHORDS, _ribbon())):
        pieces = pieces.unionByName(piece(chords, layer, "chord_rank", text))
    whole = pieces.groupBy("graph_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))

    def layer(number: int) -> Column:
        return F.array_join(F.transform(F.filter("pieces", lambda p: p["layer"] == number), lambda p: p["text"]), "\n")

    head = f'<svg xmlns="http://www.w3.org/2000/svg" width="{SIZE}" height="{SIZE}" font-family="sans-serif" font-size="12">'
    svg = F.concat_ws(
        "\n",
        F.concat(F.lit(f"{head}<defs>\n"), layer(GRADIENTS), F.lit("</defs>")),
        F.concat(F.lit(f'<g opacity="{CHORD_OPACITY}">\n'), layer(CHORDS), F.lit("</g>")),
        layer(NODES),
        F.lit("</svg>\n"),
    )
    return whole.select("graph_id", svg.alias("svg"))
