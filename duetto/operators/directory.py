"""One record per artist seen anywhere in the stored responses, and the graph of their countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetto.operators.entities import kind_columns

NAMED = "array<struct<artist_id:string,name:string>>"


def newest_hits(responses: DataFrame) -> DataFrame:
    """Each artist's newest hit in any response, whatever its status or rank in the list.

    The newest is that of the latest response (time, then id), there the first. Artists found
    by many searches are reduced to one hit in each task before the shuffle.
    """
    hits = responses.select("fetched_at", "request_id", F.posexplode("artists").alias("place", "hit")).filter("hit.id IS NOT NULL")
    newest = F.max_by("hit", F.struct("fetched_at", "request_id", -F.col("place")))
    return hits.groupBy(F.col("hit.id").alias("artist_id")).agg(newest.alias("hit")).select(
        "artist_id",
        F.col("hit.name").alias("name"),
        F.col("hit.area.name").alias("country"),
        F.col("hit.type").alias("type"),
        F.col("hit.gender").alias("gender"),
        F.col("hit")["begin-area"]["name"].alias("city"),
    )


def credited_names() -> Column:
    """The distinct (artist_id, name) of a page's credits: the name as credited and the artist's own.

    Every track counts, with a recording or not, and so do the owner's own credits.
    """

    def joined(arrays: Column) -> Column:
        return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))

    def of_credit(credit: Column) -> Column:
        artist = credit["artist"]
        return F.array(*[F.struct(artist["id"].alias("artist_id"), n.alias("name")) for n in (credit["name"], artist["name"])])

    def of_medium(medium: Column) -> Column:
        return joined(F.transform(medium["tracks"], lambda t: joined(F.transform(t["artist-credit"], of_credit))))

    names = joined(F.transform("releases", lambda r: joined(F.transform(r["media"], of_medium))))
    return F.array_distinct(F.filter(names, lambda n: n["artist_id"].isNotNull())).cast(NAMED)


def artist_directory(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Every artist that was ever a hit, owned a catalogue or was credited, with all names stored for it.

    Details come from the newest hit. An artist without one has only names, and is called by
    the first of them in binary order.
    """
    nameless = F.lit(None).cast("string").alias("name")
    seen = (
        pages.select(F.inline(credited_names()))
        .unionByName(pages.select(F.col("owner_id").alias("artist_id"), nameless))
        .unionByName(responses.select(F.explode("artists").alias("hit")).select(F.col("hit.id").alias("artist_id"), F.col("hit.name").alias("name")))
    )
    names = seen.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    kind, gender = kind_columns()
    hits = newest_hits(responses).select("artist_id", "name", "country", gender.alias("gender"), kind.alias("type"), "city", F.lit(True).alias("hit"))
    name = F.when(F.col("hit"), F.col("name")).otherwise(F.get("names", F.lit(0)))
    return names.join(hits, "artist_id", "left").select("artist_id", name.alias("name"), "country", "gender", "type", "city", "names")


def country_weights(edges: DataFrame, hits: DataFrame) -> DataFrame:
    """The links between artists (a, b, weight) added up by their countries, in both directions.

    A link within one country counts twice. Links of artists without a known country don't count.
    """
    countries = hits.filter(F.col("country").isNotNull()).select("artist_id", "country")
    linked = edges
    for end in ("a", "b"):
        linked = linked.join(countries.select(F.col("artist_id").alias(end), F.col("country").alias(f"{end}_country")), end)
    both = F.array(
        F.struct(F.col("a_country").alias("src"), F.col("b_country").alias("dst")),
        F.struct(F.col("b_country").alias("src"), F.col("a_country").alias("dst")),
    )
    sums = linked.groupBy("a_country", "b_country").agg(F.sum("weight").alias("weight"))
    return sums.select("weight", F.inline(both)).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def weight_rows(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A sparse symmetric table (src, dst, weight) as the rows of one matrix, and its nodes (i, label).

    Nodes are numbered by their label in binary order. The labels are few (countries), so one
    window and every row of the matrix stay short.
    """
    in_order = Window.partitionBy(F.lit(0)).orderBy("label")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cells = weights.groupBy(F.col("src").alias("label")).agg(F.map_from_entries(F.collect_list(F.struct("dst", "weight"))).alias("cells"))
    numbered = cells.withColumn("i", F.row_number().over(in_order) - 1).withColumn("labels", F.collect_list("label").over(everything))
    vector = F.transform("labels", lambda label: F.coalesce(F.try_element_at("cells", label), F.lit(0).cast("long")))
    rows = numbered.select(F.lit(0).alias("matrix_id"), "i", vector.alias("vector"), F.size("labels").alias("n"))
    return rows, numbered.select("i", "label")
