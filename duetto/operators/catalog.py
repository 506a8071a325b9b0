"""Catalogue operators: releases, their cap, and the flattening to track credits.

A catalogue page is one row holding an array of releases, each with media, tracks
and credits. Per-catalogue facts (the title list, release and title counts, the
reported size) are computed inside the row with array functions, so they need no
explode and no regrouping shuffle. Only the credit path is exploded, because the
collaboration count groups credits across catalogues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetto.functions.text import fold_title
from duetto.operators.current import latest_per_key

PAGE_SIZE = 100  # releases per catalogue page the service returns; only these count

CREDIT_KEYS = ["graph_id", "owner_id", "release_pos", "medium_pos", "track_pos", "credit_pos"]


def explode_releases(catalogs: DataFrame, keys: Sequence[str] = ("graph_id", "owner_id")) -> DataFrame:
    """One row per release element, with its 0-based position in the page."""
    exploded = catalogs.select(*keys, F.posexplode("releases").alias("release_pos", "release"))
    return exploded.select(
        *keys,
        F.col("release_pos").cast("int").alias("release_pos"),
        F.col("release.id").alias("release_id"),
        F.col("release.title").alias("title"),
        F.coalesce(F.size("release.media"), F.lit(0)).cast("int").alias("n_media"),
        F.col("release.media").alias("media"),
    )


def cap_releases(releases: DataFrame, limit: int | None = PAGE_SIZE) -> DataFrame:
    """Keep each owner's first ``limit`` releases; ``None`` keeps them all."""
    if limit is None:
        return releases
    return releases.filter(F.col("release_pos") < F.lit(limit))


def cap_page(catalogs: DataFrame, limit: int | None = PAGE_SIZE) -> DataFrame:
    """Truncate the releases array of each catalogue row to its first ``limit``."""
    if limit is None:
        return catalogs
    return catalogs.withColumn("releases", F.slice("releases", 1, limit))


def attach_catalog(entities: DataFrame, releases: DataFrame) -> DataFrame:
    """Pair each roster entity with the releases of its own catalogue for that roster."""
    ents = entities.select("graph_id", "idx", F.col("id").alias("owner_id"))
    return releases.join(ents, ["graph_id", "owner_id"], "inner").select(
        "graph_id", "idx", "owner_id", "release_pos", "title"
    )


def flatten_credits(
    releases: DataFrame, keys: Sequence[str] = ("graph_id", "owner_id"), carry: Sequence[str] = ()
) -> DataFrame:
    """Unnest releases to one row per track credit.

    Positions are array positions. Empty or null arrays give no rows, and a track is
    never multiplied by the entries of its recording map. ``carry`` names further
    release-level columns to keep on every credit.
    """
    carry = list(carry)
    media = releases.select(
        *keys, "release_pos", "title", *carry, F.posexplode("media").alias("medium_pos", "medium")
    )
    tracks = media.select(
        *keys, "release_pos", "medium_pos", "title", *carry, F.posexplode("medium.tracks").alias("track_pos", "track")
    )
    credits = tracks.select(
        *keys,
        "release_pos",
        "medium_pos",
        "track_pos",
        "title",
        *carry,
        F.coalesce(F.size("track.recording") > 0, F.lit(False)).alias("has_recording"),
        F.posexplode("track.artist-credit").alias("credit_pos", "credit"),
    )
    return credits.select(
        *keys,
        "release_pos",
        F.col("medium_pos").cast("int").alias("medium_pos"),
        F.col("track_pos").cast("int").alias("track_pos"),
        F.col("credit_pos").cast("int").alias("credit_pos"),
        "title",
        *carry,
        "has_recording",
        F.col("credit.artist.id").alias("credited_id"),
    )


def _joined(arrays: Column) -> Column:
    return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))


def page_artists(limit: int | None = PAGE_SIZE) -> Column:
    """The distinct ids credited on a page's first ``limit`` releases."""

    def of_tracks(tracks: Column) -> Column:
        return _joined(F.transform(tracks, lambda t: F.transform(t["artist-credit"], lambda c: c["artist"]["id"])))

    def of_release(release: Column) -> Column:
        return _joined(F.transform(release["media"], lambda m: of_tracks(m["tracks"])))

    releases = F.col("releases") if limit is None else F.slice("releases", 1, limit)
    return F.array_distinct(_joined(F.transform(releases, of_release)))


def page_credits(limit: int | None = PAGE_SIZE) -> Column:
    """The track credits of a page's first ``limit`` releases, release by release, without all else.

    Computed inside the page row, so that looking for the current fetch sorts and moves
    these short arrays instead of the nested releases. A track is an array of numbers: 1 if
    it has a recording, else 0, then the place of every credited id in the column ``artists``
    (see page_artists), as most ids of a page are credited on many of its tracks.
    """

    def of_track(track: Column) -> Column:
        recorded = F.coalesce(F.size(track["recording"]) > 0, F.lit(False)).cast("int")
        places = F.transform(track["artist-credit"], lambda c: F.array_position("artists", c["artist"]["id"]).cast("int"))
        return F.concat(F.array(recorded), places)

    def of_release(release: Column) -> Column:
        media = F.transform(release["media"], lambda m: F.transform(m["tracks"], of_track))
        return F.struct(release["title"].alias("title"), media.alias("media"))

    releases = F.col("releases") if limit is None else F.slice("releases", 1, limit)
    return F.transform(releases, of_release)


def current_credits(pages: DataFrame, keys: Sequence[str] = ("graph_id", "owner_id")) -> DataFrame:
    """One row per track credit of the current fetch of each ``keys``, as flatten_credits gives them."""
    listed = pages.select(*keys, "fetched_at", "fetch_id", "releases", page_artists().alias("artists"))
    credited = listed.select(*keys, "fetched_at", "fetch_id", "artists", page_credits().alias("credits"))
    current = latest_per_key(credited, keys, ["fetched_at", "fetch_id"])
    releases = current.select(*keys, "artists", F.posexplode("credits").alias("release_pos", "release"))
    kept = [*keys, "artists", "release_pos", F.col("release.title").alias("title")]
    media = releases.select(*kept, F.posexplode("release.media").alias("medium_pos", "tracks"))
    tracks = media.select(*media.columns[:-1], F.posexplode("tracks").alias("track_pos", "track"))
    places = F.slice("track", 2, F.size("track"))
    credits = tracks.select(
        *tracks.columns[:-1], (F.get("track", F.lit(0)) == 1).alias("has_recording"), F.posexplode(places).alias("credit_pos", "place")
    )
    positions = ["release_pos", "medium_pos", "track_pos", "credit_pos"]
    return credits.select(*keys, *positions, "title", "has_recording", F.get("artists", F.col("place") - 1).alias("credited_id"))


def require_recording(credits: DataFrame) -> DataFrame:
    """Credits on tracks with a recording; the others never count as collaborations."""
    return credits.filter(F.col("has_recording"))


def drop_self_pairs(credits: DataFrame) -> DataFrame:
    """Drop self-credits and credits without an artist id (exact id comparison)."""
    return credits.filter(F.col("credited_id").isNotNull() & (F.col("credited_id") != F.col("owner_id")))


def restrict_to_roster(credits: DataFrame, entities: DataFrame) -> DataFrame:
    """Credits whose owner and credited artist are both entities of the same roster.

    A task looks credits up in a hash table of its entities, the far smaller side, and never
    sorts the credits.
    """
    ids = entities.select("graph_id", "id").hint("shuffle_hash")
    owned = credits.join(ids.withColumnRenamed("id", "owner_id"), ["graph_id", "owner_id"], "left_semi")
    both = owned.join(ids.withColumnRenamed("id", "credited_id"), ["graph_id", "credited_id"], "left_semi")
    return both.select(*credits.columns)


def page_titles(limit: int | None = PAGE_SIZE):
    """The titles of a page's first ``limit`` releases, in page order, as a Column."""
    releases = F.col("releases") if limit is None else F.slice("releases", 1, limit)
    return F.transform(releases, lambda r: r["title"])


def collect_titles(catalogs: DataFrame, limit: int | None = PAGE_SIZE, carry: Sequence[str] = ()) -> DataFrame:
    """The record list of each catalogue: titles in page order, repeats and nulls kept."""
    return catalogs.select("graph_id", "owner_id", *carry, page_titles(limit).alias("record_list"))


def count_releases(catalogs: DataFrame, limit: int | None = PAGE_SIZE, carry: Sequence[str] = ()) -> DataFrame:
    """Listed releases (reissues each time) and distinct exact titles (null is one value)."""
    titles = page_titles(limit)
    return catalogs.select(
        "graph_id",
        "owner_id",
        *carry,
        F.size(titles).cast("long").alias("number_releases"),
        F.size(F.array_distinct(titles)).cast("long").alias("distinct_titles"),
    )


def listed_releases(catalogs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """How many releases each catalogue row lists and how many the service reports."""
    listed = F.size("releases").cast("int").alias("listed")
    return catalogs.select("graph_id", "owner_id", *carry, listed, F.col("release_count").cast("int").alias("reported"))


def capped_catalogues(counts: DataFrame) -> DataFrame:
    """Catalogues whose page lists fewer releases than the service reports."""
    missing = (F.col("reported") - F.col("listed")).alias("missing")
    return counts.filter("reported > listed").select("graph_id", "owner_id", "listed", "reported", missing)


def title_case_variants(releases: DataFrame) -> DataFrame:
    """Titles of one catalogue that differ only in case or surrounding white space."""
    titled = releases.filter(F.col("title").isNotNull()).withColumn("folded", fold_title(F.col("title")))
    grouped = titled.groupBy("graph_id", "owner_id", "folded").agg(
        F.array_sort(F.collect_set("title")).alias("variants"),
        F.count(F.lit(1)).alias("n_releases"),
    )
    return grouped.filter(F.size("variants") >= 2)
