"""Incremental maintenance of current searches, current fetches and collaboration edges.

New search responses and catalogue fetches land over time, late, repeated and in
any order. The state kept between runs is small and narrow:

* ``searches``: the current successful search per seed, with its first hit;
* ``heads``: the current fetch per (graph_id, owner_id);
* ``credits``: the distinct (credited artist, title) links of each current fetch
  that can count as collaborations (recorded track, another artist's id);
* ``edges``: the collaboration edges of every roster.

Both "current" merges take a maximum of (time, id), which is commutative and
idempotent, so the state never depends on how rows were batched or ordered, and
replaying rows changes nothing. Only rosters touched by new rows are recomputed;
the edges of every other roster are carried over unchanged, and a recomputed
roster's pairs are updated, inserted or deleted (a pair whose weight fell to 0
disappears). The tables are divided by a hash of the roster, and a run reads and
rewrites only the parts its new rows fall into; it commits them together through
:class:`~duetto.sources.store.SnapshotStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duetto import schemas
from duetto.operators import entities as ent
from duetto.operators import graph
from duetto.operators.current import latest_per_key, usable_searches
from duetto.sources.landed import landed_files, landed_rows, remember_files
from duetto.sources.store import SnapshotStore, hash_part, parts_of

SEARCH_STATE = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("seed_pos", T.IntegerType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_hits", T.IntegerType()),
        T.StructField("first_hit", schemas.HIT),
    ]
)

HEAD_STATE = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CREDIT_STATE = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("credited_id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

EDGE_STATE = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("weight", T.LongType()),
    ]
)


def search_summary(responses: DataFrame) -> DataFrame:
    """Usable search responses reduced to what the state keeps."""
    return usable_searches(responses).select(
        "graph_id",
        "seed_pos",
        "request_id",
        "fetched_at",
        F.size("artists").cast("int").alias("n_hits"),
        F.get(F.col("artists"), 0).alias("first_hit"),
    )


def merge_searches(state: DataFrame, new: DataFrame) -> DataFrame:
    return latest_per_key(state.unionByName(new), ["graph_id", "seed_pos"], ["fetched_at", "request_id"])


def merge_heads(state: DataFrame, new: DataFrame) -> DataFrame:
    return latest_per_key(state.unionByName(new), ["graph_id", "owner_id"], ["fetched_at", "fetch_id"])


def page_summary(pages: DataFrame) -> DataFrame:
    """Fetched pages reduced to what the state keeps: countable pairs in place of the releases."""
    return graph.paired_pages(pages, ["graph_id", "owner_id"])


def page_links(summaries: DataFrame) -> DataFrame:
    """Distinct countable (credited artist, title) links of each page; copied pages add nothing."""
    return graph.explode_pairs(summaries, ["graph_id", "owner_id", "fetch_id"]).distinct()


def hits_from_searches(searches: DataFrame) -> DataFrame:
    """The best-match rows (as ``best_match`` gives them) from the search state."""
    hit = F.col("first_hit")
    return searches.filter(F.col("n_hits") > 0).select(
        "graph_id",
        "seed_pos",
        hit["id"].alias("id"),
        hit["name"].alias("name"),
        hit["score"].alias("score"),
        hit["type"].alias("type"),
        hit["gender"].alias("gender"),
        hit["area"]["name"].alias("area_name"),
        hit["begin-area"]["name"].alias("begin_area_name"),
    )


def edges_from_state(searches: DataFrame, heads: DataFrame, credits: DataFrame) -> DataFrame:
    """Collaboration edges of the rosters present in the given state slices."""
    entities = ent.roster_entities(hits_from_searches(searches))
    ids = entities.select("graph_id", "id")
    current = credits.join(heads.select("graph_id", "owner_id", "fetch_id"), ["graph_id", "owner_id", "fetch_id"], "left_semi")
    linked = current.join(ids.withColumnRenamed("id", "owner_id"), ["graph_id", "owner_id"], "left_semi").join(
        ids.withColumnRenamed("id", "credited_id"), ["graph_id", "credited_id"], "left_semi"
    )
    return graph.symmetrize(graph.count_collaborations(linked))


class EdgeRefresher:
    """Applies batches of new searches and fetches to the stored state and edges."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = SnapshotStore(spark, root)

    def state(self, name: str, record: dict | None = None, parts: list[int] | None = None) -> DataFrame:
        schema = {"searches": SEARCH_STATE, "heads": HEAD_STATE, "credits": CREDIT_STATE, "edges": EDGE_STATE}[name]
        return self.store.read(name, schema, record, parts)

    def apply_landed(self, searches: DataFrame, pages: DataFrame) -> dict:
        """Apply the rows of those input files that no earlier run took; without any, commit nothing."""
        last = self.store.last_commit()
        files = landed_files(self.store, last, searches, pages)
        rows = landed_rows(files, last, searches, pages)
        return last if rows is None else self.apply(*rows, files=files)

    def apply(
        self, searches_new: DataFrame, pages_new: DataFrame, extra: dict | None = None, files: DataFrame | None = None
    ) -> dict:
        """Merge new rows, recompute touched rosters, and commit one progress record.

        ``files`` are the input files that hold the rows, if later runs are to skip them.
        """
        return self.apply_summaries(search_summary(searches_new), page_summary(pages_new), extra, files)

    def apply_summaries(
        self, new_searches: DataFrame, new_pages: DataFrame, extra: dict | None = None, files: DataFrame | None = None
    ) -> dict:
        """``apply`` for rows that search_summary and page_summary have reduced before."""
        last = self.store.last_commit()
        run = last["run"] + 1
        tables = dict(last.get("tables", {}))

        new_heads = new_pages.select("graph_id", "owner_id", "fetch_id", "fetched_at")
        touched = new_searches.select("graph_id").unionByName(new_heads.select("graph_id")).distinct()
        parts = parts_of(touched, hash_part("graph_id"))
        written = {"run": run, "tables": tables}

        def replace(name: str, rows: DataFrame) -> None:
            tables[name] = self.store.replace_parts(name, rows, hash_part("graph_id"), parts, run, last)

        replace("searches", merge_searches(self.state("searches", last, parts), new_searches))
        replace("heads", merge_heads(self.state("heads", last, parts), new_heads))
        heads = self.state("heads", written, parts)
        links = self.state("credits", last, parts).unionByName(page_links(new_pages)).distinct()
        replace("credits", links.join(heads.select("graph_id", "owner_id", "fetch_id"), ["graph_id", "owner_id", "fetch_id"], "left_semi"))

        searches = self.state("searches", written, parts).join(touched, "graph_id", "left_semi")
        credits = self.state("credits", written, parts).join(touched, "graph_id", "left_semi")
        recomputed = edges_from_state(searches, heads.join(touched, "graph_id", "left_semi"), credits)
        kept = self.state("edges", last, parts).join(touched, "graph_id", "left_anti")
        replace("edges", kept.unionByName(recomputed))
        if files is not None:
            tables["files"] = remember_files(self.store, files, run, last)

        record = {**written, **(extra or {})}
        self.store.commit(record)
        return record
