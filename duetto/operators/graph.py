"""The collaboration graph: directed title counts, weighted edges and their views.

A link runs from a catalogue's owner to an artist credited on one of its tracks
(with a recording). Its directed weight D(a, b) is the number of distinct release
titles of a's current catalogue that credit b. The undirected weight adds both
directions, so a title that qualifies in both catalogues counts twice. Edges are
sparse rows ``(graph_id, a, b, weight)`` with ``a < b`` in binary string order;
dense matrices are produced only where a profile document needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetto.operators.catalog import (
    PAGE_SIZE,
    cap_page,
    drop_self_pairs,
    flatten_credits,
    require_recording,
)
from duetto.operators.current import current_catalogs, current_catalogs_by_owner
from duetto.session import saved


def count_collaborations(credits: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """D(src, dst): distinct titles (null is one value) per owner and credited artist.

    ``struct(title)`` makes a null title one countable value. Spark plans the
    distinct count as a partial aggregation on (keys, src, dst, title), so repeated
    tracks, media and reissues collapse map-side before any shuffle.
    """
    return credits.groupBy(*keys, F.col("owner_id").alias("src"), F.col("credited_id").alias("dst")).agg(
        F.count_distinct(F.struct("title")).alias("n_titles")
    )


PAIR = "struct<credited_id:string,title:string>"


def _or_empty(items: Column) -> Column:
    return F.coalesce(items, F.array().cast(f"array<{PAIR}>"))


def page_pairs(limit: int = PAGE_SIZE) -> Column:
    """The distinct (credited_id, title) pairs of one page that can form a link.

    Computed inside the page row: releases of the first page only, tracks with a
    recording, credits of another artist's id. Null or empty arrays give no pairs.
    Because it needs no explode, it runs before the current-fetch shuffle, which
    then moves this short array instead of the nested releases.
    """
    owner = F.col("owner_id")

    def track_pairs(release: Column, track: Column) -> Column:
        credited = F.filter(
            track["artist-credit"], lambda c: c["artist"]["id"].isNotNull() & (c["artist"]["id"] != owner)
        )
        return F.transform(
            credited, lambda c: F.struct(c["artist"]["id"].alias("credited_id"), release["title"].alias("title"))
        )

    def medium_pairs(release: Column, medium: Column) -> Column:
        recorded = F.filter(medium["tracks"], lambda t: F.coalesce(F.size(t["recording"]) > 0, F.lit(False)))
        return _or_empty(F.flatten(F.transform(recorded, lambda t: _or_empty(track_pairs(release, t)))))

    def release_pairs(release: Column) -> Column:
        return _or_empty(F.flatten(F.transform(release["media"], lambda m: medium_pairs(release, m))))

    releases = F.slice("releases", 1, limit)
    return F.array_distinct(_or_empty(F.flatten(F.transform(releases, release_pairs))))


def paired_pages(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Page header columns with the page's linkable pairs in place of its releases."""
    return pages.select(*keys, "fetched_at", "fetch_id", page_pairs().alias("pairs"))


def explode_pairs(paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (owner, credited artist, title) pair of each page."""
    return paired.select(*keys, F.explode("pairs").alias("p")).select(*keys, "p.credited_id", "p.title")


def roster_directed(pages: DataFrame, entities: DataFrame) -> DataFrame:
    """Directed counts between entities of each roster, from current catalogues.

    Catalogues of non-entities are dropped before exploding; the owner filter
    shares the (graph_id, owner_id) partitioning of the current-fetch window.
    """
    keys = ["graph_id", "owner_id"]
    ids = entities.select("graph_id", "id")
    owned = current_catalogs(paired_pages(pages, keys)).join(
        ids.withColumnRenamed("id", "owner_id"), keys, "left_semi"
    )
    credits = explode_pairs(owned, keys).join(
        ids.withColumnRenamed("id", "credited_id"), ["graph_id", "credited_id"], "left_semi"
    )
    return count_collaborations(credits)


def release_year(date):
    """The year of a release date written YYYY-MM-DD or YYYY; null otherwise."""
    return F.when(date.rlike(r"^[0-9]{4}(-[0-9]{2}-[0-9]{2})?\z"), F.substring(date, 1, 4).cast("int"))


def roster_directed_by_year(pages: DataFrame, entities: DataFrame) -> DataFrame:
    """D(src, dst) split by release year: distinct titles per owner, credited entity and year.

    ``pages`` must carry each release's ``date``. A title released in several years
    counts once in each of them; releases without a readable year form a null year.
    """
    ids = entities.select("graph_id", "id")
    owned = current_catalogs(pages).join(ids.withColumnRenamed("id", "owner_id"), ["graph_id", "owner_id"], "left_semi")
    dated = cap_page(owned).select(
        "graph_id", "owner_id", F.posexplode("releases").alias("release_pos", "release")
    ).select(
        "graph_id",
        "owner_id",
        F.col("release_pos").cast("int").alias("release_pos"),
        F.col("release.title").alias("title"),
        release_year(F.col("release.date")).alias("year"),
        F.col("release.media").alias("media"),
    )
    credits = drop_self_pairs(require_recording(flatten_credits(dated, carry=["year"]))).join(
        ids.withColumnRenamed("id", "credited_id"), ["graph_id", "credited_id"], "left_semi"
    )
    return credits.groupBy("graph_id", F.col("owner_id").alias("src"), F.col("credited_id").alias("dst"), "year").agg(
        F.count_distinct(F.struct("title")).alias("n_titles")
    )


def global_directed(pages: DataFrame) -> DataFrame:
    """Directed counts over the whole catalogue: each owner's current fetch, any credit."""
    catalogs = current_catalogs_by_owner(paired_pages(pages, ["owner_id"]))
    return count_collaborations(explode_pairs(catalogs, ["owner_id"]), keys=())


def symmetrize(directed: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """Add each direction to its reverse: one row per unordered pair, ``a < b``."""
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return (
        directed.groupBy(*keys, lo.alias("a"), hi.alias("b"))
        .agg(F.sum("n_titles").cast("long").alias("weight"))
        .filter(F.col("weight") > 0)
    )


def both_directions(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """Each undirected edge as two rows (keys, id, other, weight)."""
    fwd = edges.select(*keys, F.col("a").alias("id"), F.col("b").alias("other"), "weight")
    rev = edges.select(*keys, F.col("b").alias("id"), F.col("a").alias("other"), "weight")
    return fwd.unionByName(rev)


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, links): nodes (n, id) give every endpoint a number, links are edges (a, b, weight) by number.

    Numbers follow the order of the ids and so stand for them in any comparison. Repeated
    passes over the links then shuffle numbers instead of long ids.
    """
    edges = saved(edges.select("a", "b", "weight"), "graph-edges")
    ids = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    nodes = saved(ids.orderBy("id").select(F.monotonically_increasing_id().alias("n"), "id"), "graph-nodes")
    for end in ("a", "b"):
        edges = edges.join(nodes.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}")), end)
    return nodes, saved(edges.select(F.col("n_a").alias("a"), F.col("n_b").alias("b"), "weight"), "graph-links")


def entity_index(entities: DataFrame) -> DataFrame:
    return entities.select("graph_id", "id", "idx")


def graph_sizes(entities: DataFrame) -> DataFrame:
    return entities.groupBy("graph_id").agg(F.count(F.lit(1)).cast("int").alias("n"))


def directed_by_index(directed: DataFrame, entities: DataFrame) -> DataFrame:
    """Directed counts keyed by roster index: (graph_id, i, j, value)."""
    idx = entity_index(entities)
    return (
        directed.join(idx.withColumnRenamed("id", "src").withColumnRenamed("idx", "i"), ["graph_id", "src"])
        .join(idx.withColumnRenamed("id", "dst").withColumnRenamed("idx", "j"), ["graph_id", "dst"])
        .select("graph_id", "i", "j", F.col("n_titles").alias("value"))
    )


def densify(directed: DataFrame, entities: DataFrame) -> DataFrame:
    """Every ordered index pair of a roster with its directed count, zero-filled.

    The n*n grid is generated per entity with ``sequence`` (no self-join); a roster
    has at most a few dozen entities, so each entity emits a short row of cells.
    """
    grid = (
        entities.select("graph_id", F.col("idx").alias("i"))
        .join(graph_sizes(entities), "graph_id")
        .select("graph_id", "i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"))
    )
    cells = directed_by_index(directed, entities)
    return grid.join(cells, ["graph_id", "i", "j"], "left").select(
        "graph_id", "i", F.col("j").cast("int").alias("j"), F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )


def adjacency_vectors(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """One zero-filled weight vector per entity, in roster order (symmetric matrix rows)."""
    idx = entity_index(entities)
    neighbours = both_directions(edges).join(
        idx.withColumnRenamed("id", "other").withColumnRenamed("idx", "j"), ["graph_id", "other"]
    )
    rows = neighbours.groupBy("graph_id", "id").agg(
        F.map_from_entries(F.collect_list(F.struct("j", "weight"))).alias("weights")
    )
    sized = entities.select("graph_id", "idx", "id").join(graph_sizes(entities), "graph_id")
    out = sized.join(rows, ["graph_id", "id"], "left")
    vector = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda j: F.coalesce(F.try_element_at(F.col("weights"), j), F.lit(0).cast("long")),
    )
    return out.select("graph_id", "idx", "id", vector.alias("colaborations"))


def pair_key(a, b, sep: str, prefix: str = ""):
    """The project's string id of an ordered pair: ``prefix + a + sep + b``."""
    return F.concat(F.lit(prefix), F.concat_ws(sep, a.cast("string"), b.cast("string")))


def label_pairs(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Edge ids ``a+b`` and index ids ``i-j`` for output."""
    idx = entity_index(entities)
    out = edges.join(idx.withColumnRenamed("id", "a").withColumnRenamed("idx", "i"), ["graph_id", "a"]).join(
        idx.withColumnRenamed("id", "b").withColumnRenamed("idx", "j"), ["graph_id", "b"]
    )
    return out.select(
        "graph_id",
        "a",
        "b",
        pair_key(F.col("a"), F.col("b"), "+").alias("id_key"),
        pair_key(F.col("i"), F.col("j"), "-").alias("idx_key"),
    )


def asymmetric_pairs(directed: DataFrame) -> DataFrame:
    """Unordered pairs whose two directed counts differ (zeros included)."""
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    both = directed.groupBy("graph_id", lo.alias("a"), hi.alias("b")).agg(
        F.sum(F.when(F.col("src") == lo, F.col("n_titles")).otherwise(0)).cast("long").alias("ab"),
        F.sum(F.when(F.col("src") == hi, F.col("n_titles")).otherwise(0)).cast("long").alias("ba"),
    )
    return both.filter(F.col("ab") != F.col("ba"))


def entity_degrees(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of edges and total weight of each entity in its roster (zeros included)."""
    stats = both_directions(edges).groupBy("graph_id", "id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("strength")
    )
    return entities.join(stats, ["graph_id", "id"], "left").select(
        *entities.columns,
        F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
        F.coalesce("strength", F.lit(0)).cast("long").alias("strength"),
    )


def graph_summary(entities: DataFrame, fetched: DataFrame, edges: DataFrame) -> DataFrame:
    """Per roster: entities, fetched entities, edge count, weight total and maximum, density.

    ``fetched`` holds (graph_id, owner_id) of current catalogues.
    """
    marked = entities.join(
        fetched.select("graph_id", F.col("owner_id").alias("id"), F.lit(1).alias("has_fetch")).distinct(),
        ["graph_id", "id"],
        "left",
    )
    nodes = marked.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_entities"), F.count("has_fetch").alias("n_fetched")
    )
    links = edges.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_edges"), F.sum("weight").alias("total_weight"), F.max("weight").alias("max_weight")
    )
    out = nodes.join(links, "graph_id", "left")
    n = F.col("n_entities")
    n_edges = F.coalesce("n_edges", F.lit(0)).cast("long")
    return out.select(
        "graph_id",
        n.cast("long").alias("n_entities"),
        F.col("n_fetched").cast("long").alias("n_fetched"),
        n_edges.alias("n_edges"),
        F.coalesce("total_weight", F.lit(0)).cast("long").alias("total_weight"),
        F.col("max_weight").cast("long").alias("max_weight"),
        F.when(n >= 2, n_edges / (n * (n - 1) / 2)).cast("double").alias("density"),
    )


def top_collaborators(edges: DataFrame, entities: DataFrame, k: int = 5) -> DataFrame:
    """Each entity's ``k`` heaviest neighbours; ties by neighbour index."""
    idx = entity_index(entities)
    neighbours = both_directions(edges).join(
        idx.withColumnRenamed("id", "other").withColumnRenamed("idx", "neighbour_idx"), ["graph_id", "other"]
    )
    window = Window.partitionBy("graph_id", "id").orderBy(F.col("weight").desc(), F.col("neighbour_idx"))
    ranked = neighbours.withColumn("rank", F.row_number().over(window).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("graph_id", "id", "rank", F.col("other").alias("neighbour_id"), "neighbour_idx", "weight")


def strongest_pairs(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest edges overall, ties by graph_id, a, b.

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged once, so only k
    rows per partition move; the rank is numbered over those k rows.
    """
    order = [F.col("weight").desc(), F.col("graph_id"), F.col("a"), F.col("b")]
    top = edges.orderBy(*order).limit(k)
    window = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select(F.row_number().over(window).cast("int").alias("rank"), "graph_id", "a", "b", "weight")


def isolated_entities(entities: DataFrame, edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Entities that touch no edge; ``fetched`` tells whether any catalogue row exists."""
    endpoints = both_directions(edges).select("graph_id", "id")
    lonely = entities.join(endpoints, ["graph_id", "id"], "left_anti")
    fetched = pages.select("graph_id", F.col("owner_id").alias("id"), F.lit(True).alias("fetched")).distinct()
    return lonely.join(fetched, ["graph_id", "id"], "left").select(
        "graph_id", "idx", "id", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def entity_roster_memberships(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Rosters each artist sits in, its weight over all of them, and a display name.

    An artist present in many rosters is a hot key here; both aggregations combine
    map-side, so its rows never gather in one task before reduction.
    """
    members = entities.groupBy("id").agg(
        F.count_distinct("graph_id").cast("long").alias("n_graphs"),
        F.min_by("name", "graph_id").alias("name"),
    )
    weights = both_directions(edges).groupBy("id").agg(F.sum("weight").alias("total_weight"))
    return members.join(weights, "id", "left").select(
        "id", "name", "n_graphs", F.coalesce("total_weight", F.lit(0)).cast("long").alias("total_weight")
    )


def degree_distribution(entities: DataFrame, edges: DataFrame) -> DataFrame:
    degrees = entity_degrees(entities, edges)
    return degrees.groupBy("graph_id", "degree").agg(F.count(F.lit(1)).cast("long").alias("n_entities"))


def neighbour_sets(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """(keys, id, neighbours): the sorted neighbour ids of every endpoint."""
    return both_directions(edges, keys).groupBy(*keys, "id").agg(F.array_sort(F.collect_list("other")).alias("nbrs"))


def triangle_counts(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Closed neighbour pairs per entity, and the local clustering coefficient.

    Each edge (a, b) closes |N(a) ∩ N(b)| triangles; an entity's triangles are half
    the sum over its edges. Intersecting neighbour arrays per edge avoids emitting
    the pairs of neighbours around a node.
    """
    nbrs = neighbour_sets(edges)
    per_edge = (
        edges.join(nbrs.select("graph_id", F.col("id").alias("a"), F.col("nbrs").alias("na")), ["graph_id", "a"])
        .join(nbrs.select("graph_id", F.col("id").alias("b"), F.col("nbrs").alias("nb")), ["graph_id", "b"])
        .select("graph_id", "a", "b", F.size(F.array_intersect("na", "nb")).alias("common"))
    )
    per_node = (
        per_edge.select("graph_id", F.col("a").alias("id"), "common")
        .unionByName(per_edge.select("graph_id", F.col("b").alias("id"), "common"))
        .groupBy("graph_id", "id")
        .agg((F.sum("common") / 2).cast("long").alias("triangles"), F.count(F.lit(1)).alias("degree"))
    )
    out = entities.join(per_node, ["graph_id", "id"], "left")
    d = F.coalesce("degree", F.lit(0))
    tri = F.coalesce("triangles", F.lit(0)).cast("long")
    return out.select(
        "graph_id",
        "idx",
        tri.alias("triangles"),
        F.when(d >= 2, tri / (d * (d - 1) / 2)).cast("double").alias("clustering"),
    )
