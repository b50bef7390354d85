"""Frequent courses of events over the histories of many patients."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_paths(histories: DataFrame, least: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """(path, patients, flagged): every list of two or more events that ``least`` histories hold in
    that order, others between them or not. ``flagged`` counts the histories that hold it with a
    flagged last event.

    ``histories`` has events, an array of (event, flag), and n, how many patients share it. Paths
    grow by one event in each round. Only the rest of a history after the earliest place of the
    path is kept, and equal rests are taken together; paths that have become rare go. ``store``
    writes a table and reads it back. None if no path is frequent.
    """
    grown = histories.select(F.array().cast("array<string>").alias("path"), F.col("events").alias("rest"), "n")
    found = None
    while True:
        names = F.transform("rest", lambda e: e["event"])
        longer = grown.select("path", "rest", "n", names.alias("names"), F.explode(F.array_distinct(names)).alias("next"))
        after = F.array_position("names", F.col("next")).cast("int") + 1
        longer = store(
            longer.select(
                F.concat("path", F.array("next")).alias("path"),
                F.slice("rest", after, F.greatest(F.size("rest") - after + 1, F.lit(0))).alias("rest"),
                F.exists("rest", lambda e: (e["event"] == F.col("next")) & (e["flag"] == 1)).alias("flagged"),
                "n",
            ).groupBy("path", "rest", "flagged").agg(F.sum("n").alias("n"))
        )
        counts = longer.groupBy("path").agg(
            F.sum("n").alias("patients"), F.sum(F.when(F.col("flagged"), F.col("n")).otherwise(0)).alias("flagged")
        )
        frequent = store(counts.where(F.col("patients") >= least))
        if frequent.isEmpty():
            return found
        if frequent.select(F.size("path")).first()[0] > 1:
            found = frequent if found is None else found.union(frequent)
        grown = longer.where(F.size("rest") > 0).join(frequent.select("path"), "path", "left_semi")
