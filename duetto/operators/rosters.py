"""What stored searches and catalogue fetches say about a roster beyond its current graph.

New links of each repeated fetch, catalogue pages still to be requested, namesakes taken
for the artist a user meant, the songs behind a link, artists worth adding, and links over
whole catalogues. All of them read credits inside the page row first, so that the shuffles
move short arrays instead of nested releases, and all compare ids and titles exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetto.operators.catalog import PAGE_SIZE
from duetto.operators.current import current_catalogs, current_searches
from duetto.operators.graph import explode_pairs, paired_pages, symmetrize

OWNED = ["graph_id", "owner_id"]
SUGGESTIONS = 10


def _owners(ids: DataFrame) -> DataFrame:
    return ids.select("graph_id", F.col("id").alias("owner_id"))


def _credited(ids: DataFrame) -> DataFrame:
    return ids.select("graph_id", F.col("id").alias("credited_id"))


def release_credits(releases: Column, fields: Callable[[Column, Column, Column], Column], counts: Callable[[Column], Column]) -> Column:
    """The distinct fields(release, track, credit) of some releases, as an array.

    Takes the credits of artists other than the column owner_id, on tracks for which
    counts(track) holds. Null and empty arrays give nothing.
    """

    def of_track(release: Column, track: Column) -> Column:
        others = F.filter(track["artist-credit"], lambda c: c["artist"]["id"] != F.col("owner_id"))
        return F.transform(others, lambda c: fields(release, track, c))

    def of_medium(release: Column, medium: Column) -> Column:
        return joined(F.transform(F.filter(medium["tracks"], counts), lambda t: of_track(release, t)))

    def joined(arrays: Column) -> Column:
        return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))

    return F.array_distinct(joined(F.transform(releases, lambda r: joined(F.transform(r["media"], lambda m: of_medium(r, m))))))


def has_recording(track: Column) -> Column:
    return F.size(track["recording"]) > 0


def added_collaborations(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Titles that link two artists of a roster (graph_id, id) in a fetch, but not in the one before it.

    Fetches of one owner for one roster follow each other by time, then id. The first one
    adds nothing, nor does a copy of a row, which follows its equal.
    """
    fetches = paired_pages(pages, OWNED).join(_owners(ids), OWNED, "left_semi")
    before = F.lag("pairs").over(Window.partitionBy(*OWNED).orderBy("fetched_at", "fetch_id"))
    added = fetches.withColumn("pairs", F.array_except("pairs", before)).filter(F.size("pairs") > 0)
    rows = explode_pairs(added, [*OWNED, "fetch_id", "fetched_at"])
    return rows.join(_credited(ids), ["graph_id", "credited_id"], "left_semi").select(
        *OWNED, "fetch_id", "fetched_at", "credited_id", "title"
    )


def missing_pages(pages: DataFrame, ids: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Catalogue pages still to be requested for the artists of all rosters (graph_id, id).

    An artist has as many releases as the latest fetch reports; a page is there if any
    fetch, for whatever roster, holds its share of them. Artists never fetched need their
    first page. One row per artist and offset, with the number of rosters that hold the artist.
    """
    stored = pages.groupBy("owner_id", "page_offset").agg(
        F.max(F.size("releases")).alias("held"), F.max(F.struct("fetched_at", "fetch_id", "release_count")).alias("latest")
    )
    catalogues = stored.groupBy(F.col("owner_id").alias("artist_id")).agg(
        F.max("latest")["release_count"].alias("total"),
        F.map_from_entries(F.collect_list(F.struct("page_offset", "held"))).alias("held"),
    )
    artists = ids.groupBy(F.col("id").alias("artist_id")).agg(F.count("*").alias("n_graphs"))
    total = F.col("total")
    offsets = F.when(total > 0, F.sequence(F.lit(0), total - 1, F.lit(page_size))).otherwise(F.array().cast("array<int>"))
    missing = F.filter(
        offsets, lambda at: F.coalesce(F.try_element_at("held", at), F.lit(-1)) < F.least(F.lit(page_size), total - at)
    )
    wanted = F.when(total.isNull(), F.array(F.lit(0))).otherwise(missing)
    return artists.join(catalogues, "artist_id", "left").select("artist_id", F.explode(wanted).alias("page_offset"), "n_graphs")


def namesake_corrections(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Seeds whose first hit is less supported by the rest of the roster than a later one.

    A hit's support is the number of artists, outside the seed's own hits, whose current
    catalogue for the roster credits it. The best supported hit wins, the earlier of equals.
    """
    found = current_searches(responses).select("graph_id", "seed_pos", F.filter("artists", lambda a: a["id"].isNotNull()).alias("artists"))
    found = found.withColumn("ids", F.array_distinct(F.transform("artists", lambda a: a["id"]))).filter(F.size("ids") > 1)
    hits = found.select("graph_id", "seed_pos", "ids", "artists", F.posexplode("ids").alias("place", "id"))
    same = F.filter("artists", lambda a: a["id"] == F.col("id"))
    hits = hits.select("graph_id", "seed_pos", "ids", "place", "id", F.get(same, F.lit(0))["name"].alias("name"))

    credits = current_catalogs(paired_pages(pages, OWNED))
    worked_with = F.array_distinct(F.transform("pairs", lambda p: p["credited_id"]))
    credits = credits.select("graph_id", "owner_id", F.explode(worked_with).alias("id"))
    counted = hits.join(credits, ["graph_id", "id"], "left").groupBy("graph_id", "seed_pos", "place", "id", "name")
    support = F.count_if(F.col("owner_id").isNotNull() & ~F.array_contains("ids", F.col("owner_id")))
    ranked = counted.agg(support.alias("support")).withColumn("hit", F.struct("place", "id", "name", "support"))
    seeds = ranked.groupBy("graph_id", "seed_pos").agg(
        F.min("hit").alias("first"), F.max_by("hit", F.struct("support", -F.col("place"))).alias("best")
    )
    return seeds.filter("best.place > first.place").select(
        "graph_id",
        "seed_pos",
        F.col("first.id").alias("first_id"),
        F.col("first.support").alias("first_support"),
        F.col("best.id").alias("best_id"),
        F.col("best.name").alias("best_name"),
        F.col("best.support").alias("best_support"),
    )


def shared_songs(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The songs behind every link of a roster: recordings of one artist that credit the other.

    All releases of the current catalogues count. A song's title is the least of its track
    titles for the pair; n_releases counts the releases that hold it, a null id as one.
    """

    def song(release: Column, track: Column, credit: Column) -> Column:
        return F.struct(
            credit["artist"]["id"].alias("credited_id"),
            F.try_element_at(track["recording"], F.lit("id")).alias("song_id"),
            track["title"].alias("title"),
            release["id"].alias("release_id"),
        )

    songs = release_credits(F.col("releases"), song, lambda t: F.try_element_at(t["recording"], F.lit("id")).isNotNull())
    current = current_catalogs(pages.select(*OWNED, "fetched_at", "fetch_id", songs.alias("songs")))
    links = current.join(_owners(ids), OWNED, "left_semi").select(*OWNED, F.inline("songs"))
    links = links.join(_credited(ids), ["graph_id", "credited_id"], "left_semi")
    pair = [F.least("owner_id", "credited_id").alias("a"), F.greatest("owner_id", "credited_id").alias("b")]
    return links.groupBy("graph_id", *pair, "song_id").agg(
        F.min("title").alias("title"), F.count_distinct(F.struct("release_id")).alias("n_releases")
    )


def suggested_members(pages: DataFrame, ids: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """The artists outside each roster who worked with most of its members, then on most titles.

    An artist credited everywhere is counted where each catalogue lies and only then added
    up, so it is one row per catalogue in the shuffle.
    """

    def credit(release: Column, _: Column, credit: Column) -> Column:
        artist = credit["artist"]
        return F.struct(artist["id"].alias("artist_id"), release["title"].alias("title"), artist["name"].alias("name"))

    credits = release_credits(F.slice("releases", 1, PAGE_SIZE), credit, has_recording)
    current = current_catalogs(pages.select(*OWNED, "fetched_at", "fetch_id", credits.alias("credits")))
    rows = current.join(_owners(ids), OWNED, "left_semi").select(*OWNED, F.inline("credits"))
    by_member = rows.groupBy(*OWNED, "artist_id").agg(
        F.count_distinct(F.struct("title")).alias("titles"), F.min("name").alias("name")
    )
    outside = by_member.groupBy("graph_id", "artist_id").agg(
        F.min("name").alias("name"), F.count("*").alias("n_members"), F.sum("titles").alias("n_titles")
    )
    outside = outside.join(ids.withColumnRenamed("id", "artist_id"), ["graph_id", "artist_id"], "left_anti")
    order = Window.partitionBy("graph_id").orderBy(F.desc("n_members"), F.desc("n_titles"), "artist_id")
    ranked = outside.withColumn("suggestion_rank", F.row_number().over(order)).filter(F.col("suggestion_rank") <= most)
    return ranked.select("graph_id", "suggestion_rank", "artist_id", "name", "n_members", "n_titles")


def whole_catalogues(pages: DataFrame, content: Column) -> DataFrame:
    """Every release of each artist's catalogue, put together from all its fetches: (owner_id, content).

    ``content`` is computed from the column ``release``. A release is taken as the latest
    fetch that holds it has it.
    """
    entries = pages.select("owner_id", "fetched_at", "fetch_id", F.explode("releases").alias("release"))
    entries = entries.select("owner_id", "fetched_at", "fetch_id", F.col("release.id").alias("release_id"), content)
    latest = Window.partitionBy("owner_id", "release_id").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return entries.withColumn("age", F.rank().over(latest)).filter("age = 1").drop("age", "fetched_at", "fetch_id", "release_id")


def whole_catalogue_edges(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The weighted links of every roster over its artists' whole catalogues.

    Links are counted once per artist, not per roster; each is then looked up in the rosters
    of whichever of its two artists sits in fewer of them. Catalogues are put together before
    artists outside all rosters are dropped, so that no join gathers an artist's many fetches.
    """

    def pair(release: Column, _: Column, credit: Column) -> Column:
        return F.struct(credit["artist"]["id"].alias("dst"), release["title"].alias("title"))

    artists = ids.groupBy(F.col("id").alias("owner_id")).agg(F.count("*").alias("n"))
    pairs = release_credits(F.array("release"), pair, has_recording).alias("pairs")
    entries = whole_catalogues(pages, pairs).join(artists, "owner_id", "left_semi")
    directed = entries.select(F.col("owner_id").alias("src"), F.inline("pairs")).groupBy("src", "dst")
    edges = symmetrize(directed.agg(F.count_distinct(F.struct("title")).alias("n_titles")), keys=())

    for end in ("a", "b"):
        edges = edges.join(artists.select(F.col("owner_id").alias(end), F.col("n").alias(f"n_{end}")), end)
    rarer = F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b"))
    edges = edges.withColumn("id", rarer).withColumn("other", F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a")))
    linked = edges.join(ids, "id").join(ids.withColumnRenamed("id", "other"), ["graph_id", "other"], "left_semi")
    return linked.select("graph_id", "a", "b", "weight")
