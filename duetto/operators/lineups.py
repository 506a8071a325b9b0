"""Groups of artists who recorded together more than once.

A line-up is a closed set: no further artist is on all of its songs. Line-ups are grown one
artist at a time, in the order of their ids, each together with everybody who is on all songs
of the grown set. A growth that would bring in an artist before the new one is left out,
because the same line-up grows elsewhere in id order; so each is found exactly once and none
needs comparing with others. Every step counts songs by group, which Spark adds up before the
shuffle; songs are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetto.operators.rosters import whole_catalogues
from duetto.session import saved

LINEUP = "artists array<string>, n_songs long"


def song_credits(release: Column) -> Column:
    """The distinct (song_id, artist_id) of a release's tracks, the catalogue's owner included."""

    def joined(arrays: Column) -> Column:
        return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))

    def of_track(track: Column) -> Column:
        song = F.try_element_at(track["recording"], F.lit("id"))
        return F.transform(track["artist-credit"], lambda c: F.struct(song.alias("song_id"), c["artist"]["id"].alias("artist_id")))

    credits = joined(F.transform(release["media"], lambda m: joined(F.transform(m["tracks"], of_track))))
    return F.array_distinct(F.filter(credits, lambda c: c["song_id"].isNotNull() & c["artist_id"].isNotNull()))


def song_artists(pages: DataFrame) -> DataFrame:
    """Sets of artists that made songs together, with the number of songs of each: (artists, n).

    Artists on a single song are left out, and so are songs with fewer than three others:
    neither can be part of a line-up.
    """
    credits = whole_catalogues(pages, song_credits(F.col("release")).alias("credits")).select(F.inline("credits")).distinct()
    often = credits.groupBy("artist_id").agg(F.count("*").alias("songs")).filter("songs > 1")
    songs = credits.join(often, "artist_id", "left_semi").groupBy("song_id").agg(F.array_sort(F.collect_list("artist_id")).alias("artists"))
    return songs.filter(F.size("artists") > 2).groupBy("artists").agg(F.count("*").alias("n"))


def recurring_lineups(pages: DataFrame) -> DataFrame:
    """Groups of three or more artists with at least two common songs, unless a further artist is on all of them."""
    songs = saved(song_artists(pages), "song-artists")
    total = songs.agg(F.sum("n")).first()[0] or 0
    counted = songs.select("n", F.explode("artists").alias("artist")).groupBy("artist").agg(F.sum("n").alias("songs"))
    everywhere = sorted(r.artist for r in counted.filter(F.col("songs") == total).collect())  # no more than any song has
    spark = pages.sparkSession
    found = spark.createDataFrame([(everywhere, total)] if total > 1 else [], LINEUP)

    # closed: a line-up; last: the artist it grew by; rest: a song's artists besides it.
    closed = F.array(*[F.lit(a) for a in everywhere]).cast("array<string>")
    state = songs.select(closed.alias("closed"), F.lit(None).cast("string").alias("last"), F.array_except("artists", closed).alias("rest"), "n")
    while True:
        later = F.filter("rest", lambda a: F.col("last").isNull() | (a > F.col("last")))
        grown = saved(state.select("closed", "rest", "n", F.explode(later).alias("new")), "lineup-songs")
        shared = grown.select("closed", "new", "n", F.explode("rest").alias("artist")).groupBy("closed", "new", "artist")
        shared = saved(shared.agg(F.sum("n").alias("n_songs")).filter("n_songs > 1"), "lineup-counts")
        support = shared.filter("artist = new").drop("artist")
        always = shared.join(support, ["closed", "new", "n_songs"]).groupBy("closed", "new", "n_songs")
        always = always.agg(F.array_sort(F.collect_list("artist")).alias("added")).filter(F.col("added")[0] == F.col("new"))
        lineups = saved(always.withColumn("artists", F.array_sort(F.concat("closed", "added"))), "lineups")
        if lineups.isEmpty():
            return found.filter(F.size("artists") > 2)
        found = found.unionByName(lineups.select("artists", "n_songs"))
        state = grown.join(lineups, ["closed", "new"]).select(
            F.col("artists").alias("closed"), F.col("new").alias("last"), F.array_except("rest", "added").alias("rest"), "n"
        )
