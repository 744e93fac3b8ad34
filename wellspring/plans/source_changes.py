"""Source ID changes and the project table's cascading reference.

A project's source_id refers to a water source; when a source is retired
its projects go, and when it is renamed its projects follow the new ID.
Each source's last change (greatest changed_at, ties to the greatest
change_id) decides what happened to it. Rows sharing a change_id are
identical copies and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import is_label
from wellspring.operators.integrity import cascade_delete, cascade_update
from wellspring.operators.joins import heavy_keys, heavy_keys_and_count, join_dimension
from wellspring.operators.latest import pick_per_key


def last_changes(changes: DataFrame) -> DataFrame:
    """One row per changed source: its last change's type and new ID."""
    distinct = changes.distinct()
    return pick_per_key(
        distinct, ["source_id"], [F.col("changed_at"), F.col("change_id")], ["change_type", "new_source_id"]
    )


def retired_sources(changes: DataFrame) -> DataFrame:
    return last_changes(changes).where(is_label("change_type", schemas.RETIRED)).select("source_id")


def renamed_sources(changes: DataFrame) -> DataFrame:
    last = last_changes(changes)
    return last.where(is_label("change_type", schemas.RENAMED) & F.col("new_source_id").isNotNull()).select(
        "source_id", "new_source_id"
    )


def retire_source_projects(projects: DataFrame, changes: DataFrame) -> DataFrame:
    return cascade_delete(projects, retired_sources(changes), "source_id")


def rename_source_projects(projects: DataFrame, changes: DataFrame) -> DataFrame:
    return cascade_update(projects, renamed_sources(changes), "source_id", "new_source_id")


CURRENT = "current"
RETIRED = "retired"
LOOP = "loop"


def _lookup(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join of `fact` to `dim` (unique on `key`), salting keys many rows point at."""
    return join_dimension(fact, dim, key, "left", heavy_keys(fact, key))


def _jump(links: DataFrame) -> DataFrame:
    """Pointer doubling over links (node, ptr, stop, flag), at most one link per node.

    `stop` says the link's ptr is an end of the chain and `flag` carries what
    the caller knows about that end. Each round joins every unfinished row
    to the row of the node it points at, so the distance it covers doubles:
    a chain of length L takes about log2(L) rounds, each one shuffle join
    and a reliable checkpoint of the rows that moved (which also keeps the
    plan from doubling).

    Returns node, ptr, dist, low, stop, flag. Finished rows (stop) point at
    their chain's end after dist links. Rows that never finish lie on or
    lead into a loop; they are jumped until dist covers every unfinished
    row, so that ptr lies on the loop and low, the smallest node among the
    dist nodes passed from node, names the whole loop when node is on it.

    Rounds stop when the unfinished count stops falling: after k rounds a
    chain row is unfinished only if its end is more than 2**k links away,
    and if such a row existed, the row on its chain exactly 2**(k-1) + 1
    links from the end would have finished in round k.
    """
    state = links.select(
        "node", "ptr", F.lit(1).cast("long").alias("dist"), F.col("node").alias("low"), "stop", "flag"
    ).checkpoint(eager=True)
    # Finished rows stay in the checkpointed piece where they finished; each
    # round writes only the rows that moved.
    pieces = [state.where(F.col("stop"))]
    moving = state.where(~F.col("stop"))
    span = 1
    # Every unfinished row points at a node (a non-NULL ptr), so one job gives
    # both the targets many rows point at and the number of unfinished rows.
    hot, left = heavy_keys_and_count(moving, "ptr")
    before = None
    while left and not (left == before and span >= left):
        target = reduce(DataFrame.unionByName, [*pieces, moving]).select(
            F.col("node").alias("ptr"),
            F.col("ptr").alias("_ptr"),
            F.col("dist").alias("_dist"),
            F.col("low").alias("_low"),
            F.col("stop").alias("_stop"),
            F.col("flag").alias("_flag"),
        )
        moved = join_dimension(moving, target, "ptr", "left", hot).select(
            "node",
            F.col("_ptr").alias("ptr"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            F.least(F.col("low"), F.col("_low")).alias("low"),
            F.col("_stop").alias("stop"),
            F.col("_flag").alias("flag"),
        ).checkpoint(eager=True)
        pieces.append(moved.where(F.col("stop")))
        moving = moved.where(~F.col("stop"))
        span *= 2
        before = left
        hot, left = heavy_keys_and_count(moving, "ptr")
    return reduce(DataFrame.unionByName, [*pieces, moving])


def resolve_source_id_chains(changes: DataFrame) -> DataFrame:
    """Follow each changed source's renames to its current ID, its retirement, or a loop.

    Every source has at most one edge (its last change): a rename points at
    the new ID, a retirement ends the chain. Chains are followed for all
    sources at once by pointer doubling (`_jump`), so the number of rounds
    grows with the logarithm of the longest chain, not its length.

    A chain that comes back to an ID it has passed is a loop; its hops count
    every distinct ID on it and the edge that leads back, i.e. the links up
    to the loop plus the loop's length. Loop nodes are the ends that the
    loop rows reach; each loop is named by its smallest ID, its length is
    the number of its nodes, and the links up to it come from a second
    doubling over the rows leading into loops, whose ends are loop nodes.

    The output has one row per source_id in the changes: its current_id
    (NULL when retired or looping), hops (edges followed, the retirement
    included) and status.
    """
    last = last_changes(changes)
    kind = (
        F.when(is_label("change_type", schemas.RENAMED) & F.col("new_source_id").isNotNull(), F.lit("rename"))
        .when(is_label("change_type", schemas.RETIRED), F.lit("retire"))
    )
    kinds = last.select("source_id", kind.alias("kind"), "new_source_id").checkpoint(eager=True)
    renames = kinds.where(F.col("kind") == "rename").select(
        F.col("source_id").alias("node"), F.col("new_source_id").alias("ptr")
    )
    at_end = kinds.select(F.col("source_id").alias("ptr"), F.col("kind").alias("_kind"))
    links = _lookup(renames, at_end, "ptr").select(
        "node",
        "ptr",
        F.coalesce(F.col("_kind") != "rename", F.lit(True)).alias("stop"),
        F.coalesce(F.col("_kind") == "retire", F.lit(False)).alias("flag"),
    )
    jumped = _jump(links)

    # Loops: the nodes that loop rows point at after the jumps lie on the loops.
    looping = jumped.where(~F.col("stop")).select("node", "ptr", "low")
    ring_nodes = looping.select(F.col("ptr").alias("node")).distinct()
    ring_of = _lookup(
        looping.select("node", "ptr"), looping.select(F.col("node").alias("ptr"), F.col("low").alias("ring")), "ptr"
    ).select("node", "ring")
    ring_len = ring_nodes.join(ring_of, "node").groupBy("ring").agg(F.count(F.lit(1)).alias("ring_len"))
    lead_in = renames.join(looping.select("node"), "node").join(ring_nodes, "node", "left_anti")
    on_ring = ring_nodes.select(F.col("node").alias("ptr"), F.lit(True).alias("_ring"))
    lead_links = _lookup(lead_in, on_ring, "ptr").select(
        "node", "ptr", F.coalesce(F.col("_ring"), F.lit(False)).alias("stop"), F.lit(False).alias("flag")
    )
    lead_len = _jump(lead_links).select("node", F.col("dist").alias("lead"))
    loop_hops = (
        _lookup(ring_of, ring_len, "ring")
        .join(lead_len, "node", "left")
        .select("node", (F.coalesce(F.col("lead"), F.lit(0)) + F.col("ring_len")).alias("loop_hops"))
    )

    ended = jumped.where(F.col("stop")).select(
        "node", F.col("ptr").alias("end"), F.col("dist").alias("end_dist"), F.col("flag").alias("end_retired")
    )
    resolved = kinds.join(ended, kinds["source_id"] == ended["node"], "left").drop("node").join(
        loop_hops, kinds["source_id"] == loop_hops["node"], "left"
    )
    is_loop = F.col("loop_hops").isNotNull()
    retired = F.coalesce(F.col("end_retired"), F.col("kind") == "retire", F.lit(False))
    chained = F.col("end").isNotNull()
    status = F.when(is_loop, F.lit(LOOP)).when(retired, F.lit(RETIRED)).otherwise(F.lit(CURRENT))
    current_id = F.when(is_loop | retired, F.lit(None).cast("string")).when(chained, F.col("end")).otherwise(
        F.col("source_id")
    )
    steps = F.coalesce(F.col("end_dist"), F.lit(0))
    hops = F.when(is_loop, F.col("loop_hops")).when(retired, steps + 1).otherwise(steps)
    return resolved.select(
        "source_id", current_id.alias("current_id"), hops.cast("int").alias("hops"), status.alias("status")
    )


# Reference SQL (DuckDB).
_LAST_CHANGES = """
SELECT source_id, change_type, new_source_id FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM source_changes)) WHERE rn = 1
"""
RETIRE_SOURCE_PROJECTS_SQL = f"""
SELECT * FROM backlog_projects p WHERE NOT EXISTS (
  SELECT 1 FROM ({_LAST_CHANGES}) c WHERE c.source_id = p.source_id AND lower(trim(c.change_type)) = 'retired')
"""
RENAME_SOURCE_PROJECTS_SQL = f"""
SELECT p.project_id, coalesce(c.new_source_id, p.source_id) AS source_id, p.address, p.town, p.province,
       p.source_type, p.improvement, p.source_status, p.date_of_completion, p.comments
FROM backlog_projects p LEFT JOIN (
  SELECT * FROM ({_LAST_CHANGES}) WHERE lower(trim(change_type)) = 'renamed' AND new_source_id IS NOT NULL
) c ON c.source_id = p.source_id
"""
