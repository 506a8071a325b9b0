"""The collaboration graph of every roster at any earlier moment.

A link's weight changes only when a fetch replaces an artist's catalogue, and a link exists
only while both artists are in the roster. Both are written as differences that take effect
at a moment; running sums over the moments of a pair then give its weight through time. No
graph is ever computed twice, however many moments there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetto.operators.current import latest_per_key, usable_searches
from duetto.operators.graph import count_collaborations, explode_pairs, paired_pages

PAIR = ["graph_id", "a", "b"]


def _until_replaced(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows that were current at some moment, with ``until``, when the next one took over.

    Of the rows of one moment only the greatest by ``order`` ever counts.
    """
    last = latest_per_key(rows, [*keys, "fetched_at"], [order])
    return last.withColumn("until", F.lead("fetched_at").over(Window.partitionBy(*keys).orderBy("fetched_at")))


def _steps(rows: DataFrame, keys: list[Column | str], amount: Column) -> DataFrame:
    """What changes at each moment: the amount arrives at ``fetched_at`` and leaves at ``until``."""
    come_and_go = F.array(
        F.struct(F.col("fetched_at").alias("at"), amount.alias("step")), F.struct(F.col("until").alias("at"), (-amount).alias("step"))
    )
    return rows.select(*keys, F.inline(F.filter(come_and_go, lambda s: s["at"].isNotNull())))


def membership_steps(responses: DataFrame) -> DataFrame:
    """When each artist joined (+1) or left (-1) a roster: (graph_id, id, at, step).

    An artist is in the roster while it is the first hit of any seed's current search.
    """
    first = F.get(F.col("artists"), F.lit(0))["id"].alias("id")
    searches = usable_searches(responses).select("graph_id", "seed_pos", "request_id", "fetched_at", first)
    held = _until_replaced(searches, ["graph_id", "seed_pos"], "request_id").filter(F.col("id").isNotNull())
    seeds = _steps(held, ["graph_id", "id"], F.lit(1)).groupBy("graph_id", "id", "at").agg(F.sum("step").alias("step"))
    by_time = Window.partitionBy("graph_id", "id").orderBy("at")
    present = seeds.withColumn("present", (F.sum("step").over(by_time) > 0).cast("int"))
    step = F.col("present") - F.coalesce(F.lag("present").over(by_time), F.lit(0))
    return present.select("graph_id", "id", "at", step.alias("step")).filter("step != 0")


def weight_steps(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """When the weight between two artists of (graph_id, id) changed: (graph_id, a, b, at, step)."""
    keys = ["graph_id", "owner_id"]
    fetches = _until_replaced(paired_pages(pages, keys), keys, "fetch_id")
    fetches = fetches.join(ids.withColumnRenamed("id", "owner_id"), keys, "left_semi")
    credits = explode_pairs(fetches, [*keys, "fetched_at", "until"]).join(
        ids.withColumnRenamed("id", "credited_id"), ["graph_id", "credited_id"], "left_semi"
    )
    counts = count_collaborations(credits, ["graph_id", "fetched_at", "until"])
    pair = ["graph_id", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    steps = _steps(counts, pair, F.col("n_titles")).groupBy(*PAIR, "at").agg(F.sum("step").alias("step"))
    return steps.filter("step != 0")


def edge_history(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per pair and longest period of one weight above 0; ``valid_to`` is null for today's links."""
    members = membership_steps(responses)
    weights = weight_steps(pages, members.select("graph_id", "id").distinct())
    nothing = F.lit(0).cast("long")
    steps = weights.select(*PAIR, "at", F.col("step").alias("weight"), nothing.alias("ends"))
    pairs = weights.select(*PAIR).distinct()
    for end in ("a", "b"):
        joined = pairs.join(members.withColumnRenamed("id", end), ["graph_id", end])
        steps = steps.unionByName(joined.select(*PAIR, "at", nothing.alias("weight"), F.col("step").cast("long").alias("ends")))
    moments = steps.groupBy(*PAIR, "at").agg(F.sum("weight").alias("weight"), F.sum("ends").alias("ends"))

    by_time = Window.partitionBy(*PAIR).orderBy("at")
    weight = F.when(F.sum("ends").over(by_time) == 2, F.sum("weight").over(by_time)).otherwise(nothing)
    known = moments.select(*PAIR, "at", weight.alias("weight"))
    changed = known.withColumn("before", F.coalesce(F.lag("weight").over(by_time), nothing)).filter("weight != before")
    periods = changed.withColumn("valid_to", F.lead("at").over(by_time)).filter("weight > 0")
    return periods.select(*PAIR, F.col("at").alias("valid_from"), "valid_to", "weight")
