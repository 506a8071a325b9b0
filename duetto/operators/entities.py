"""Entity resolution: from stored name searches to each roster's ordered entities.

A seed resolves to the first hit of its current successful search, with no
re-ranking. An artist reached from several seeds of one roster keeps its earliest
seed, and the kept seeds get a dense 0-based index in seed order: the matrix index
of the roster's graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetto.functions.text import fold_name, trim_space
from duetto.operators.current import current_searches

HIT_FIELDS = ["id", "name", "score", "type", "gender", "area_name", "begin_area_name"]


def read_search_results(responses: DataFrame) -> DataFrame:
    """One ordered hit list per seed, from its current successful search."""
    return current_searches(responses).select("graph_id", "seed_pos", "request_id", "artists")


def best_match(search_results: DataFrame) -> DataFrame:
    """The first hit of each seed's current search, flattened; empty lists give no row."""
    hit = F.get(F.col("artists"), 0)
    return search_results.filter(F.size("artists") > 0).select(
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


def project_entity(hits: DataFrame) -> DataFrame:
    """Profile fields of a hit: country from its area, city from its begin-area."""
    return hits.select(
        "graph_id",
        "seed_pos",
        "id",
        "name",
        F.col("area_name").alias("country"),
        F.col("begin_area_name").alias("city"),
        "type",
        "gender",
    )


def kind_columns(type_col: str = "type", gender_col: str = "gender") -> tuple:
    """The profile rule for kinds, both outputs decided from the original type.

    A ``Person`` becomes an ``author`` and keeps its gender; any other kind, null
    included, keeps its type and gets the string ``NA`` as gender.
    """
    person = F.coalesce(F.col(type_col) == F.lit("Person"), F.lit(False))
    new_type = F.when(person, F.lit("author")).otherwise(F.col(type_col))
    new_gender = F.when(person, F.col(gender_col)).otherwise(F.lit("NA"))
    return new_type, new_gender


def normalize_kind(projected: DataFrame) -> DataFrame:
    new_type, new_gender = kind_columns()
    return projected.select("graph_id", "seed_pos", "id", new_type.alias("type"), new_gender.alias("gender"))


def _kept_hits(hits: DataFrame) -> DataFrame:
    """One hit per (graph_id, id): the one from the smallest seed position."""
    others = [c for c in hits.columns if c not in ("graph_id", "id", "seed_pos")]
    kept = (
        hits.filter(F.col("id").isNotNull())
        .groupBy("graph_id", "id")
        .agg(F.min_by(F.struct("seed_pos", *others), F.col("seed_pos")).alias("hit"))
    )
    return kept.select("graph_id", "id", "hit.*")


def with_roster_index(kept: DataFrame) -> DataFrame:
    """Dense 0-based index of each kept seed within its graph, in seed order.

    A roster holds at most a few dozen seeds, so the per-graph window is narrow.
    """
    window = Window.partitionBy("graph_id").orderBy("seed_pos")
    return kept.withColumn("idx", (F.row_number().over(window) - 1).cast("int"))


def index_roster(hits: DataFrame) -> DataFrame:
    kept = hits.filter(F.col("id").isNotNull()).groupBy("graph_id", "id").agg(F.min("seed_pos").alias("seed_pos"))
    return with_roster_index(kept).select("graph_id", "id", "seed_pos", "idx")


def roster_entities(hits: DataFrame) -> DataFrame:
    """The node table of all graphs: resolved, de-duplicated, indexed entities."""
    indexed = with_roster_index(_kept_hits(hits))
    new_type, new_gender = kind_columns()
    return indexed.select(
        "graph_id",
        "idx",
        "seed_pos",
        "id",
        "name",
        F.col("area_name").alias("country"),
        new_gender.alias("gender"),
        new_type.alias("type"),
        F.col("begin_area_name").alias("city"),
    )


def distinct_seeds(seeds: DataFrame) -> DataFrame:
    """One row per (graph_id, seed_pos); repeated rows of a seed are equal."""
    return seeds.groupBy("graph_id", "seed_pos").agg(F.min("seed_name").alias("seed_name"))


def unresolved_seeds(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Roster seeds with no usable first hit, and why."""
    attempts = responses.groupBy("graph_id", "seed_pos").agg(
        F.max(((F.col("status") == 200) & F.col("artists").isNotNull()).cast("int")).alias("any_usable")
    )
    current = current_searches(responses).select("graph_id", "seed_pos", F.size("artists").alias("n_hits"))
    joined = (
        distinct_seeds(seeds)
        .join(attempts, ["graph_id", "seed_pos"], "left")
        .join(current, ["graph_id", "seed_pos"], "left")
    )
    reason = (
        F.when(F.col("any_usable").isNull(), F.lit("never_searched"))
        .when(F.col("n_hits").isNull(), F.lit("failed"))
        .when(F.col("n_hits") == 0, F.lit("no_hits"))
    )
    return joined.select("graph_id", "seed_pos", "seed_name", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def duplicate_resolutions(hits: DataFrame) -> DataFrame:
    """Artists reached from two or more seeds of one roster."""
    grouped = (
        hits.filter(F.col("id").isNotNull())
        .groupBy("graph_id", "id")
        .agg(
            F.count_distinct("seed_pos").cast("int").alias("n_seeds"),
            F.min("seed_pos").alias("kept_pos"),
            F.array_sort(F.collect_set("seed_pos")).alias("seed_positions"),
        )
    )
    return grouped.filter(F.col("n_seeds") >= 2)


def seed_hit_mismatches(seeds: DataFrame, hits: DataFrame) -> DataFrame:
    """Seeds whose typed name and resolved name differ beyond case and spacing."""
    joined = distinct_seeds(seeds).join(
        hits.select("graph_id", "seed_pos", F.col("id").alias("hit_id"), F.col("name").alias("hit_name")),
        ["graph_id", "seed_pos"],
        "inner",
    )
    differs = ~fold_name(F.col("seed_name")).eqNullSafe(fold_name(F.col("hit_name")))
    return joined.filter(differs).select("graph_id", "seed_pos", "seed_name", "hit_id", "hit_name")


def recode_labels(entities: DataFrame, label_maps: DataFrame, fields=("gender", "type", "country")) -> DataFrame:
    """Display labels for stored values; values without a label pass through.

    When several labels exist for a value, the smallest after trimming wins. The
    label table is tiny; adaptive execution broadcasts it by its measured size.
    """
    labels = label_maps.groupBy("field", "value").agg(F.min(trim_space(F.col("label"))).alias("label"))
    out = entities
    for field in fields:
        one = labels.filter(F.col("field") == F.lit(field)).select(
            F.col("value").alias(f"_{field}_value"), F.col("label").alias(f"_{field}_label")
        )
        out = out.join(one, out[field] == one[f"_{field}_value"], "left")
        out = out.withColumn(f"{field}_label", F.coalesce(F.col(f"_{field}_label"), F.col(field)))
    return out.select("graph_id", "idx", *[f"{f}_label" for f in fields])
