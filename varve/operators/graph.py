"""Directed graph traversal to any depth, using iterative joins materialised to shared storage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from varve.operators.frames import union_all
from varve.operators.sizing import broadcast_if_small
from varve.scratch import AppendOnlyStagingTable, Stager, checkpoint, stage, workspace

# Each pass checks its results against the full visited set, so expanding several hops per pass amortises that cost.
STEPS_PER_PASS = 4


@dataclass(frozen=True)
class Reachability:
    """The nodes reachable from each start node, with shortest-path hop counts. A start reaches itself in 0 hops.

    Start nodes with the same successors reach the same nodes, so they share one search. Searches are packed 64 per
    `block`, one `bit` each. In `reached`, the bitmask `mask` marks the searches that first visit `node` after `hops`
    edges (at least one). Start nodes whose paths overlap in a hub or a cycle therefore share rows.
    """

    starts: DataFrame
    reached: DataFrame

    def pairs(self) -> DataFrame:
        """Return one row per `start` and reachable `node`, with the distance in `hops`."""
        non_self_pairs = (
            _explode_bitmask(self.reached)
            .join(self.starts, ["block", "bit"])
            .filter("node != start")
        )
        return non_self_pairs.select("start", "node", "hops").union(
            self.starts.select("start", "start", F.lit(0))
        )

    def counts(self) -> DataFrame:
        """Count the reachable `nodes` per `start` and `hops` without enumerating the pairs."""
        per_mask = self.reached.groupBy("block", "mask", "hops").agg(
            F.count("*").alias("nodes")
        )
        per_search = (
            _explode_bitmask(per_mask)
            .groupBy("block", "bit", "hops")
            .agg(F.sum("nodes").alias("nodes"))
        )
        # A search can cycle back to one of its start nodes, which must not count itself twice.
        revisits = self.starts.join(
            self.reached.withColumnRenamed("node", "start"), ["block", "start"]
        )
        count_deltas = (
            per_search.join(self.starts, ["block", "bit"])
            .select("start", "hops", "nodes")
            .union(
                revisits.filter(F.getbit("mask", "bit") == 1).select(
                    "start", "hops", F.lit(-1)
                )
            )
            .union(self.starts.select("start", F.lit(0), F.lit(1)))
        )
        return (
            count_deltas.groupBy("start", "hops")
            .agg(F.sum("nodes").alias("nodes"))
            .filter("nodes > 0")
        )


def breadth_first_search(edges: DataFrame, starts: DataFrame) -> Reachability:
    """Run a multi-source BFS from `starts` (one column) over `edges` (two columns: source, destination).

    The number of passes is the maximum distance divided by `STEPS_PER_PASS`.
    """
    with workspace(edges.sparkSession) as stager:
        staged_edges = stager(_normalise_edges(edges))
        successors = (
            starts.toDF("start")
            .distinct()
            .join(staged_edges.toDF("start", "node"), "start", "left")
        )
        bits = stage(_assign_search_bits(successors, stager))
        seeds = bits.join(staged_edges.toDF("start", "node"), "start").groupBy(
            "block", "node"
        )
        return Reachability(
            bits,
            _search(
                staged_edges,
                seeds.agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask")),
                stager,
            ),
        )


def find_reachable_nodes(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every `node` reachable from `starts`, including the starts. Uses one search, so each appears once."""
    with workspace(edges.sparkSession) as stager:
        seeds = (
            starts.toDF("node")
            .distinct()
            .selectExpr("0L AS block", "node", "1L AS mask")
        )
        return _search(stager(_normalise_edges(edges)), seeds, stager).select("node")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "next").filter("node != next").distinct()


def _assign_search_bits(successors: DataFrame, stager: Stager) -> DataFrame:
    """Assign each `start` the `block` and `bit` of its successor set, identified by a 128-bit hash."""
    hashes = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "node")).alias(name)
        for name in ("low", "high")
    }
    hashed = stager(successors.groupBy("start").agg(*hashes.values()))
    # Materialise the non-deterministic IDs so that a retry cannot change them.
    searches = stager(
        hashed.select(*hashes)
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    return hashed.join(searches, list(hashes)).selectExpr(
        "start", "number div 64 AS block", "int(number % 64) AS bit"
    )


def _explode_bitmask(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `bit` set in its `mask`."""
    return df.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter(
        F.getbit("mask", "bit") == 1
    )


def _search(edges: DataFrame, seeds: DataFrame, stager: Stager) -> DataFrame:
    """Return `seeds` at 1 hop plus all first visits reachable from them. Each pass appends only new visits."""
    # Each level is used twice: as output and as input to the next. Spark reuses the computation only if no filter
    # is pushed down into just one of the two branches, so filter nulls up front to leave none to infer.
    edges = broadcast_if_small(edges.filter("node IS NOT NULL AND next IS NOT NULL"))
    visited = AppendOnlyStagingTable(edges.sparkSession)
    depth = 1
    frontier = visited.add(seeds.withColumn("hops", F.lit(depth)))
    while not frontier.isEmpty():
        levels = [frontier]
        for hops in range(depth + 1, depth + STEPS_PER_PASS + 1):
            successors = (
                levels[-1]
                .join(edges, "node")
                .groupBy("block", F.col("next").alias("node"))
            )
            levels.append(
                successors.agg(
                    F.bit_or("mask").alias("mask"), F.lit(hops).alias("hops")
                )
            )
        visits = stager(union_all(levels[1:]))
        previous_visits = visited.read().join(visits, ["block", "node"], "left_semi")
        new_visits = _keep_min_hops(visits.unionByName(previous_visits)).filter(
            F.col("hops") > depth
        )
        depth += STEPS_PER_PASS
        frontier = visited.add(new_visits).filter(F.col("hops") == depth)
    return visited.read()


def _keep_min_hops(visits: DataFrame) -> DataFrame:
    """For each node, keep each search's bit only in the row with the fewest hops."""
    preceding = (
        Window.partitionBy("block", "node")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    visited_mask = F.coalesce(F.bit_or("mask").over(preceding), F.lit(0))
    return visits.withColumn(
        "mask", F.col("mask").bitwiseAND(F.bitwise_not(visited_mask))
    ).filter(F.col("mask") != 0)


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root` and the number of `steps` to it.

    `edges` has two columns (node, parent) and must be acyclic, with one parent per node. Uses pointer jumping:
    each pass replaces a node's ancestor with that ancestor's ancestor, so a path of n edges takes log n passes.
    """
    paths = checkpoint(
        edges.toDF("node", "root").withColumns(
            {"steps": F.lit(1), "done": F.lit(False)}
        )
    )
    while True:
        ancestors = paths.toDF("root", "next_root", "next_steps", "next_done")
        extended_paths = (
            paths.filter(~F.col("done"))
            .join(ancestors, "root", "left")
            .select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            )
        )
        progress = Observation()
        all_paths = paths.filter("done").unionByName(extended_paths)
        paths = checkpoint(
            all_paths.observe(progress, F.count_if(~F.col("done")).alias("open"))
        )
        if not progress.get["open"]:
            return paths.drop("done")
