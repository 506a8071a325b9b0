"""Finding stored artists by a misspelt name, without comparing all names.

Two names within two edits of each other become equal when at most two characters are
deleted from each, so every name is filed under all its shortened forms and names are
joined on those. Long names would have too many of them: they are cut into three pieces
instead, of which two edits leave one intact. Either way the join only proposes pairs, and
the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetto.functions.text import fold_marks
from duetto.operators.entities import distinct_seeds

MAX_EDITS = 2
#: Code points up to which a searched name is filed by its shortened forms.
SHORT_NAME = 32


def shortened(name: Column) -> Column:
    """Hashes of a name and of all forms that lack one or two of its characters."""
    places = F.sequence(F.lit(0), F.length(name))

    def without(text: Column, at: Column) -> Column:
        # Place 0 deletes nothing.
        return F.when(at == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))

    def twice(at: Column) -> Column:
        later = F.filter(places, lambda other: (other == 0) | (other >= at) & (other < F.length(name)))
        return F.transform(later, lambda other: F.xxhash64(without(without(name, at), other)))

    return F.array_distinct(F.flatten(F.transform(places, twice)))


def pieces(name: Column, lengths: Column, shift: int) -> Column:
    """Hashes of three pieces of a name, as they lie in names of the given lengths, moved by up to shift."""

    def of_length(length: Column) -> Column:
        width = F.floor(length / 3).cast("int")

        def piece(number: Column) -> Column:
            moves = F.sequence(F.greatest(F.lit(-shift), -number * width), F.lit(shift))
            starts = F.transform(moves, lambda move: number * width + move + 1)
            return F.transform(starts, lambda start: F.xxhash64(length, number, F.substring(name, start, width)))

        return F.flatten(F.transform(F.array(*[F.lit(i) for i in range(3)]), piece))

    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def close_names(searched: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (searched, known, distance) of names at most two edits apart, from two tables of distinct names (name)."""
    size = F.length("name")
    nearby = F.sequence(size - MAX_EDITS, size + MAX_EDITS)
    by_form = searched.filter(size <= SHORT_NAME).select("name", F.explode(shortened(F.col("name"))).alias("key"))
    by_piece = searched.filter(size > SHORT_NAME).select("name", F.explode(pieces(F.col("name"), nearby, MAX_EDITS)).alias("key"))
    forms = known.filter(size <= SHORT_NAME + MAX_EDITS).select("name", F.explode(shortened(F.col("name"))).alias("key"))
    cuts = known.filter(size > SHORT_NAME - MAX_EDITS).select("name", F.explode(pieces(F.col("name"), F.array(size), 0)).alias("key"))
    joined = [
        mine.withColumnRenamed("name", "searched").join(theirs.withColumnRenamed("name", "known"), "key").drop("key")
        for mine, theirs in ((by_form, forms), (by_piece, cuts))
    ]
    pairs = joined[0].unionByName(joined[1]).distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("searched", "known", MAX_EDITS))
    return pairs.filter("distance >= 0")


def search_names(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """The stored artist nearest to each seed's name: (graph_id, seed_pos, artist_id, name, distance).

    Every hit of every search is a known artist. Names are compared without case, marks and
    extra white space. Equal names are found by an ordinary join; only the rest is searched
    for with up to two edits. Equally near artists: the smallest id, then its smallest name.
    """
    seeds = distinct_seeds(seeds).withColumn("searched", fold_marks(F.col("seed_name")))
    hits = responses.select(F.explode("artists").alias("hit")).select("hit.id", "hit.name").distinct()
    hits = hits.filter("id is not null and name is not null").withColumn("known", fold_marks(F.col("name")))
    # A name stands for its smallest artist: of names equally near, the smallest artist is in one of them.
    known = hits.groupBy("known").agg(F.min(F.struct("id", "name")).alias("artist"))

    searched = seeds.select("searched").distinct()
    equal = searched.join(known.withColumnRenamed("known", "searched"), "searched", "left")
    exact = equal.filter("artist is not null").select("searched", F.lit(0).alias("distance"), "artist")
    rest = equal.filter("artist is null").select(F.col("searched").alias("name"))
    close = close_names(rest, known.select(F.col("known").alias("name"))).join(known, "known")
    best = exact.unionByName(close.select("searched", "distance", "artist")).groupBy("searched")
    best = best.agg(F.min(F.struct("distance", "artist")).alias("best"))
    return seeds.join(best, "searched").select(
        "graph_id",
        "seed_pos",
        F.col("best.artist.id").alias("artist_id"),
        F.col("best.artist.name").alias("name"),
        F.col("best.distance").alias("distance"),
    )
