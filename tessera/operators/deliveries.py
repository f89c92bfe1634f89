"""Checks across delivered files: references between feeds, periods, hierarchies and table history.

Every function takes the ``outcomes`` of arrivals (:func:`tessera.operators.ingest.arrival_outcomes`)
and the ``parsed`` files.  Arrivals follow each other by archive time, ties by id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators.ingest import DATE_PATTERN, INTEGER_PATTERN
from tessera.operators.series import largest_before

CODE_FEEDS = ["lead times", "rebate rates"]
HEX, FLIPPED = "0123456789ABCDEF", "FEDCBA9876543210"


def delivered_rows(arrivals: DataFrame, parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The data rows of each arrival's file with the named cells; a column that the file lacks is null."""
    cells = [F.get("record", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in columns]
    return arrivals.join(parsed.where("row_no > 0").select("archive_path", "row_no", *cells), "archive_path")


def product_code_check(outcomes: DataFrame, parsed: DataFrame, feeds: list[str] = CODE_FEEDS, table: str = "product_class") -> DataFrame:
    """Product codes of ``feeds`` that the live ``table`` did not hold when their file arrived.

    ``last_arrival_id`` tells which earlier load of the table was the last to hold the code, if any.
    """
    event = ["env", "archive_datetime", "arrival_id"]
    day = F.substring("archive_datetime", 1, 8).alias("day")
    order = ["archive_datetime", "arrival_id", "loads"]
    load = F.when(F.col("loads"), F.struct("archive_datetime", "arrival_id"))
    asking = outcomes.where(F.col("feed").isin(feeds) & (F.col("outcome") != "rejected")).select(*event, "feed", "archive_path")
    loading = outcomes.where((F.col("outcome") == "published") & (F.col("table_name") == table)).select(*event, "archive_path")

    arrived = asking.select(*event, day, F.lit(False).alias("loads")).union(loading.select(*event, day, F.lit(True)))
    live = largest_before(arrived, ["env"], "day", order, load).where("not loads").select("arrival_id", F.col("before.arrival_id").alias("live"))

    asked = delivered_rows(asking, parsed, ["product_code"]).where("product_code is not null").groupBy(*event, "feed", "product_code").agg(F.count("*").alias("rows"))
    held = delivered_rows(loading, parsed, ["product_code"]).where("product_code is not null").select(*event, "product_code").distinct()
    codes = asked.select(*event, day, "product_code", "feed", "rows", F.lit(False).alias("loads")).unionByName(held.select(*event, day, "product_code", F.lit(True).alias("loads")), allowMissingColumns=True)
    last = largest_before(codes, ["env", "product_code"], "day", order, load).where("not loads").withColumn("last_arrival_id", F.col("before.arrival_id"))
    # The live version holds the code exactly if it is the last load that did.
    missing = last.join(live, "arrival_id").where("last_arrival_id is null or last_arrival_id <> live")
    return missing.select("arrival_id", "env", "feed", "product_code", "rows", "last_arrival_id")


def _real_date(text: str) -> Column:
    return F.when(F.col(text).rlike(DATE_PATTERN), F.try_to_date(F.col(text), "yyyy-MM-dd"))


def contract_overlaps(outcomes: DataFrame, parsed: DataFrame, feed: str = "contract extract") -> DataFrame:
    """Contracts whose period shares a day with an earlier contract of the same customer.

    Each is listed once, beside the earlier contract that ends last.  A contract counts as its
    last accepted file states it; those without a customer or a real period take no part.
    """
    accepted = outcomes.where((F.col("feed") == feed) & F.col("outcome").isin("staged", "published")).select("env", "archive_datetime", "arrival_id", "archive_path")
    cells = ["customer_name", "start_date", "end_date"]
    stated = delivered_rows(accepted, parsed, ["contract_no", *cells]).where("contract_no is not null")
    latest = stated.groupBy("env", "contract_no").agg(F.max(F.struct("archive_datetime", "arrival_id", "row_no", *cells)).alias("l"))
    contracts = latest.select("env", "contract_no", *[f"l.{c}" for c in cells])
    contracts = contracts.withColumns({c: _real_date(c) for c in ("start_date", "end_date")}).where("customer_name is not null and start_date <= end_date")
    # Of equal end dates the smallest number wins: flipped digits and a last letter reverse the order of texts.
    flipped = F.concat(F.translate(F.hex("contract_no"), HEX, FLIPPED), F.lit("G"))
    earlier = largest_before(contracts, ["env", "customer_name"], "start_date", ["contract_no"], F.struct("end_date", flipped.alias("flipped")))
    number = F.unhex(F.translate(F.rtrim(F.col("before.flipped"), F.lit("G")), FLIPPED, HEX)).cast("string")
    return earlier.where("before.end_date >= start_date").select(
        "env", "customer_name", "contract_no", "start_date", "end_date", number.alias("earlier_contract_no"), F.col("before.end_date").alias("earlier_end_date")
    )


def _walks(roots: Iterable[int], starts: list[int], ends: list[int]) -> Iterator[list[int]]:
    """Walk depth first from each root to all nodes not seen before; gives each walk's nodes as it leaves them.

    ``ends[starts[i]:starts[i + 1]]`` are the nodes that node ``i`` links to.
    """
    seen, at = bytearray(len(starts)), list(starts)
    for root in roots:
        if seen[root]:
            continue
        seen[root] = 1
        path, left = [root], []
        while path:
            node = path[-1]
            if at[node] == starts[node + 1]:
                left.append(path.pop())
                continue
            to = ends[at[node]]
            at[node] += 1
            if not seen[to]:
                seen[to] = 1
                path.append(to)
        yield left


def on_cycle(node: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Whether each link from ``node`` to ``parent`` is part of a cycle.  Nodes are numbered from 0.

    It is if both ends reach each other.  Walking back along the links, from the node left last
    on the way out, reaches exactly the nodes that do (Kosaraju's algorithm).
    """
    count = int(max(node.max(initial=-1), parent.max(initial=-1))) + 1

    def linked(tail: np.ndarray, head: np.ndarray) -> tuple[list[int], list[int]]:
        return np.append(0, np.cumsum(np.bincount(tail, minlength=count))).tolist(), head[np.argsort(tail, kind="stable")].tolist()

    left = [n for walk in _walks(range(count), *linked(node, parent)) for n in walk]
    group = np.zeros(count, np.int64)
    for number, walk in enumerate(_walks(reversed(left), *linked(parent, node))):
        group[walk] = number
    return group[node] == group[parent]


def _cyclic(links: pa.Table) -> pa.Table:
    size = len(links)
    ids = pa.chunked_array([*links["node_id"].chunks, *links["parent_id"].chunks], pa.string()).combine_chunks()
    numbers = pc.dictionary_encode(ids).indices.to_numpy()
    return links.filter(pa.array(on_cycle(numbers[:size], numbers[size:])))


def org_hierarchy_check(outcomes: DataFrame, parsed: DataFrame, feed: str = "org hierarchy") -> DataFrame:
    """Links of delivered organisation hierarchies with a missing parent, on a cycle, or between wrong levels.

    A file is checked by itself, once, however often it arrives.  Its links fit one task, as the
    file did when it was parsed.
    """
    arrived = outcomes.where((F.col("feed") == feed) & (F.col("outcome") != "rejected")).select("arrival_id", "archive_path")
    level = F.when(F.col("node_level").rlike(INTEGER_PATTERN), F.col("node_level").try_cast("decimal(38,0)"))
    rows = delivered_rows(arrived.select("archive_path").distinct(), parsed, ["node_id", "parent_id", "node_level"]).where("node_id is not null").withColumn("level", level)
    link = ["archive_path", "node_id", "parent_id"]
    links = rows.where("parent_id is not null").groupBy(*link).agg(F.collect_set("level").alias("levels"))
    parents = rows.groupBy("archive_path", F.col("node_id").alias("parent_id")).agg(F.collect_set(F.col("level") + 1).alias("below"))
    joined = links.join(parents, ["archive_path", "parent_id"], "left")
    kind = F.when(F.col("below").isNull(), "missing parent").when(~F.arrays_overlap("levels", "below"), "wrong level")
    found = joined.select("archive_path", kind.alias("kind"), "node_id", "parent_id").where("kind is not null")
    # Only a parent with rows of its own can lead on.
    cycles = joined.where("below is not null").select(link).groupBy("archive_path").applyInArrow(_cyclic, "archive_path string, node_id string, parent_id string")
    found = found.union(cycles.select("archive_path", F.lit("cycle"), "node_id", "parent_id"))
    return arrived.join(found, "archive_path").select("arrival_id", "kind", "node_id", "parent_id")


def provider_history(outcomes: DataFrame, parsed: DataFrame, table: str = "provider") -> DataFrame:
    """From when until when each provider stood in the live table with which data.

    A period ends with the next load that lacks the provider or changes its data; the end of one
    that still lasts is null.
    """
    loads = outcomes.where((F.col("outcome") == "published") & (F.col("table_name") == table))
    in_turn = Window.partitionBy("env").orderBy("archive_datetime", "arrival_id")
    loaded_at = tx.compact_timestamp("archive_datetime")
    loads = loads.withColumn("load", F.struct("arrival_id", loaded_at.alias("at")))
    loads = loads.select("env", "archive_path", "load", F.lead("load").over(in_turn).alias("next_load"), F.row_number().over(in_turn).alias("turn"))

    cells = ["provider_name", "city", "state", "active_flag"]
    rows = delivered_rows(loads.select("archive_path").distinct(), parsed, ["provider_id", *cells]).where("provider_id is not null")
    first = rows.groupBy("archive_path", "provider_id").agg(F.min(F.struct("row_no", F.struct(*cells).alias("data"))).alias("first"))
    held = loads.join(first.select("archive_path", "provider_id", "first.data"), "archive_path")

    series = Window.partitionBy("env", "provider_id").orderBy("turn")
    state = F.struct("turn", "data")

    def breaks(other: str, step: int) -> Column:
        same = (F.col(f"{other}.turn") == F.col("turn") + step) & F.col(f"{other}.data").eqNullSafe(F.col("data"))
        return ~F.coalesce(same, F.lit(False))

    edges = held.withColumns({"earlier": F.lag(state).over(series), "later": F.lead(state).over(series)})
    edges = edges.withColumns({"starts": breaks("earlier", -1), "ends": breaks("later", 1)}).where("starts or ends")
    # What follows a start that is not an end is the end of the same period.
    until = F.when(F.col("ends"), F.col("next_load")).otherwise(F.lead("next_load").over(series))
    return edges.withColumn("until", until).where("starts").select(
        "env",
        "provider_id",
        *[f"data.{c}" for c in cells],
        F.col("load.arrival_id").alias("from_arrival_id"),
        F.col("until.arrival_id").alias("to_arrival_id"),
        F.col("load.at").alias("valid_from"),
        F.col("until.at").alias("valid_to"),
    )
