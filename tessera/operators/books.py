"""Replaying an ordered edit log on a keyless record table of ``(title, pages)``.

``add`` appends a row; ``update`` moves every row equal to ``(title, pages)`` to
``(new_title, new_pages)``; ``delete`` removes every such row.  A null never
matches.  Because an edit touches *all* rows of its key, the log forms a forest:

* every added row, and every update (as the rows it moves), flows into the next
  edit on its (target) key, or stays on that key for good when no edit follows;
* a delete ends its rows; a key with no further edit ends them in the table.

The rows an edit touches are the added rows in its subtree, and a row's final
key is the key of its root.  Both come from pointer jumping (``O(log depth)``
rounds of joins, each written to the checkpoint folder to cut lineage), so the log is never
replayed in one task.  The "next edit on a key" lookup is a window per key
split into edit-id buckets, so a key edited very often is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

BUCKET = 1 << 16


def _key_id(title: Column, pages: Column) -> Column:
    return F.to_json(F.struct(title.alias("t"), pages.alias("p")))


def _next_event(items: DataFrame, events: DataFrame, bucket: int) -> DataFrame:
    """For each item ``(key, t, node)`` the smallest event time on ``key`` after ``t`` (or null)."""
    both = items.select("key", "t", F.lit(1).alias("kind"), "node", F.lit(None).cast("bigint").alias("et")).unionByName(
        events.select("key", "t", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("node"), F.col("t").alias("et"))
    ).withColumn("b", F.floor(F.col("t") / bucket))
    within = Window.partitionBy("key", "b").orderBy("t", "kind").rowsBetween(1, Window.unboundedFollowing)
    local = both.withColumn("nxt", F.min("et").over(within))
    firsts = both.groupBy("key", "b").agg(F.min("et").alias("first_t"))
    later = Window.partitionBy("key").orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    carry = firsts.withColumn("later_t", F.min("first_t").over(later)).select("key", "b", "later_t")
    resolved = local.where(F.col("kind") == 1).join(carry, ["key", "b"], "left")
    return resolved.select("node", "key", F.coalesce("nxt", "later_t").alias("next_t"))


def edit_forest(current: DataFrame, edits: DataFrame, bucket: int = BUCKET) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(node, parent, w)`` of the forest and terminal keys ``(node, title, pages)``.

    ``current`` holds existing rows ``(title, pages, position)`` that precede every edit.
    """
    e = edits.select("edit_id", "action", "title", "pages", "new_title", "new_pages")
    matchable = F.col("title").isNotNull() & F.col("pages").isNotNull()
    events = e.where(F.col("action").isin("update", "delete") & matchable).select(
        _key_id(F.col("title"), F.col("pages")).alias("key"), F.col("edit_id").alias("t")
    )
    adds = e.where(F.col("action") == "add").select(
        F.col("title"), F.col("pages"), F.col("edit_id").alias("position")
    ).unionByName(current.select("title", "pages", "position"))
    add_items = adds.select(
        F.concat(F.lit("r:"), F.col("position").cast("string")).alias("node"),
        "title",
        "pages",
        F.col("position").alias("t"),
    )
    upd_items = e.where((F.col("action") == "update") & matchable).select(
        F.concat(F.lit("e:"), F.col("edit_id").cast("string")).alias("node"),
        F.col("new_title").alias("title"),
        F.col("new_pages").alias("pages"),
        F.col("edit_id").alias("t"),
    )
    items = add_items.unionByName(upd_items).withColumn("key", _key_id(F.col("title"), F.col("pages")))
    item_matchable = F.col("title").isNotNull() & F.col("pages").isNotNull()
    nxt = _next_event(items.where(item_matchable), events, bucket)
    with_next = items.join(nxt.select("node", "next_t"), "node", "left")
    terminal = F.concat(F.lit("k:"), F.col("key"))
    parent = F.when(F.col("next_t").isNotNull(), F.concat(F.lit("e:"), F.col("next_t").cast("string"))).otherwise(terminal)
    item_nodes = with_next.select(
        "node", parent.alias("parent"), F.when(F.col("node").startswith("r:"), F.lit(1)).otherwise(F.lit(0)).alias("w")
    )
    event_nodes = e.where(F.col("action").isin("update", "delete")).select(
        F.concat(F.lit("e:"), F.col("edit_id").cast("string")).alias("node")
    )
    # Matchable updates already appear as items (with their parent); other edits are roots.
    roots = event_nodes.join(upd_items.select("node"), "node", "left_anti").select(
        "node", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("w")
    )
    terminals = items.select(terminal.alias("node"), "title", "pages").dropDuplicates(["node"])
    term_nodes = terminals.select("node", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("w"))
    nodes = item_nodes.unionByName(roots).unionByName(term_nodes)
    return nodes, terminals


def resolve_forest(nodes: DataFrame) -> DataFrame:
    """Subtree weight ``d`` and root of every node, by pointer jumping.

    Each round doubles the jump ``j`` and adds the weights of nodes whose jump
    lands here; ``r`` jumps with roots pointing at themselves and ends at the root.
    """
    cur = nodes.select(
        "node",
        F.col("parent").alias("j"),
        F.coalesce(F.col("parent"), F.col("node")).alias("r"),
        F.col("w").cast("bigint").alias("d"),
    )
    cur = materialize(cur, "edit-forest")
    while cur.where(F.col("j").isNotNull()).limit(1).count():
        hop = cur.select(F.col("node").alias("_n"), F.col("j").alias("_jj"), F.col("r").alias("_rr"))
        inflow = cur.where(F.col("j").isNotNull()).groupBy(F.col("j").alias("node")).agg(F.sum("d").alias("_in"))
        nxt = (
            # Finished nodes have no jump; meeting themselves spreads them over tasks.
            cur.join(hop, F.coalesce(cur["j"], cur["node"]) == hop["_n"], "left")
            .select("node", F.when(F.col("j").isNotNull(), F.col("_jj")).alias("j_new"), "r", "d")
            .join(hop.select(F.col("_n").alias("r"), F.col("_rr").alias("r_new")), "r", "left")
            .join(inflow, "node", "left")
            .select(
                "node",
                F.col("j_new").alias("j"),
                F.coalesce("r_new", "r").alias("r"),
                (F.col("d") + F.coalesce(F.col("_in"), F.lit(0))).alias("d"),
            )
        )
        cur = materialize(nxt, "edit-forest")
    return cur.select("node", F.col("r").alias("root"), F.col("d").alias("rows"))


def replay(current: DataFrame, edits: DataFrame, bucket: int = BUCKET) -> tuple[DataFrame, DataFrame]:
    """Apply ``edits`` after ``current``: final rows with positions, and rows touched per edit.

    Returns ``(rows, touched)``: ``rows`` is ``(title, pages, position)`` and
    ``touched`` is ``(edit_id, action, rows)`` for every update and delete.
    """
    nodes, terminals = edit_forest(current, edits, bucket)
    resolved = resolve_forest(nodes)
    rows = (
        resolved.where(F.col("node").startswith("r:"))
        .join(terminals.select(F.col("node").alias("root"), "title", "pages"), "root")
        .select("title", "pages", F.substring_index(F.col("node"), ":", -1).cast("bigint").alias("position"))
    )
    events = edits.where(F.col("action").isin("update", "delete")).select(
        "edit_id", "action", F.concat(F.lit("e:"), F.col("edit_id").cast("string")).alias("node")
    )
    touched = events.join(resolved, "node", "left").select(
        "edit_id", "action", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    return rows, touched


def empty_books(spark) -> DataFrame:
    return spark.createDataFrame([], "title string, pages bigint, position bigint")


def book_lookup(rows: DataFrame) -> DataFrame:
    """Per non-null title of the table: pages of its earliest row and its row count."""
    return (
        rows.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min_by("pages", "position").alias("first_pages"), F.count(F.lit(1)).alias("copies"))
    )
