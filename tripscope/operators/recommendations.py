"""Destinations for each customer, judged by where customers with shared destinations go."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_PAIRS = 1_000_000  # most pairs of destinations that are sent to every executor
SCORES_PER_TASK = 1_000_000


def destination_recommendations(visited: DataFrame, top: int = 5) -> DataFrame:
    """Up to ``top`` destinations per customer that they have no trip to, best first.

    ``visited`` has user_id and destination. A destination's score is the sum of its cosine
    similarities with the customer's own destinations, over the customers who have trips to
    them. Scores that are equal to 9 decimals are in order of the destination.

    Customers with the same destinations get the same recommendations, so those are worked out
    once per set of destinations. A set is no larger than the catalogue of destinations.
    All scores of a set are added up and ranked in one task, so they are never shuffled, unless
    the catalogue has too many pairs of destinations to broadcast.
    """
    customers = visited.groupBy("user_id").agg(F.sort_array(F.collect_set("destination")).alias("places")).checkpoint(eager=True)
    sets = customers.groupBy("places").agg(F.count(F.lit(1)).alias("users"), F.min("user_id").alias("set")).checkpoint(eager=True)
    shared = (
        sets.select("users", "places", F.explode("places").alias("own")).select("users", "own", F.explode("places").alias("destination"))
        .groupBy("own", "destination").agg(F.sum("users").alias("users")))
    alone = shared.where("own = destination")
    similar = (
        shared.join(alone.select("own", F.col("users").alias("n_own")), "own").join(alone.select("destination", F.col("users").alias("n")), "destination")
        .select("own", "destination", (F.col("users") / F.sqrt(F.col("n_own") * F.col("n"))).alias("similarity"))
        .checkpoint(eager=True))
    places = similar.where("own = destination").count()
    if similar.count() <= BROADCAST_PAIRS:
        similar = F.broadcast(similar)
    tasks = max(1, ceil(sets.count() * places / SCORES_PER_TASK))
    scored = (
        sets.select("set", "places").repartition(tasks, "set").select("set", F.explode("places").alias("own")).join(similar, "own")
        .groupBy("set", "destination").agg(F.sum("similarity").alias("score"), F.max(F.col("own") == F.col("destination")).alias("known"))
        .where(~F.col("known")))
    best = Window.partitionBy("set").orderBy(F.round("score", 9).desc(), "destination")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    lists = ranked.groupBy("set").agg(F.collect_list(F.struct("rank", "destination", "score")).alias("recommended"))
    return customers.join(sets.join(lists, "set").select("places", "recommended"), "places").select("user_id", F.inline("recommended"))
