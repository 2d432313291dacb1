"""Resharding as a minimum-cost flow: even shards for the fewest bytes moved.

Rows lie in shards whose sizes have drifted apart. Each shard is cut into blocks by
a hash; the sizes of all blocks fit on the driver, however large the table. A flow
from the old sizes to the new capacities says how many bytes have to go where, and
whole blocks are chosen to make it up. Only files of shards that lose rows are
written anew; all others stay as they are and get new ones beside them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.llm.words import free_name, stored

BLOCKS = 1024


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[float]]) -> dict[tuple[int, int], int]:
    """How much each source sends to each target for the least total cost; the capacities hold the supply.

    Repeatedly sends as much as fits along the cheapest way from a source with
    supply left to a target with room left. A way may take back earlier flow.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supply), list(capacity)
    sources, targets = range(len(supply)), range(len(capacity))
    while any(left):
        to_source = [0.0 if left[s] else np.inf for s in sources]
        to_target, via, back = [np.inf] * len(capacity), [-1] * len(capacity), [-1] * len(supply)
        changed = True
        while changed:
            changed = False
            for s in sources:
                for t in targets:
                    if to_source[s] + cost[s][t] < to_target[t] - 1e-9:
                        to_target[t], via[t], changed = to_source[s] + cost[s][t], s, True
                    if flow.get((s, t), 0) and to_target[t] - cost[s][t] < to_source[s] - 1e-9:
                        to_source[s], back[s], changed = to_target[t] - cost[s][t], t, True
        end = min((t for t in targets if room[t]), key=lambda t: to_target[t])
        way, t = [], end
        while True:
            s = via[t]
            way.append((s, t, 1))
            if back[s] < 0:
                break
            t = back[s]
            way.append((s, t, -1))
        amount = min(left[s], room[end], *(flow[a, b] for a, b, sign in way if sign < 0))
        for a, b, sign in way:
            flow[a, b] += sign * amount
        left[s] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def plan_moves(sizes: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block that moves, by (old shard, block), so that all shards are of nearly equal size."""
    total, old = sum(sizes.values()), [0] * shards
    blocks: list[dict] = [{} for _ in range(shards)]
    for (shard, block), size in sizes.items():
        old[shard] += size
        blocks[shard][shard, block] = size
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    flow = cheapest_flow(old, capacity, [[float(s != t) for t in range(shards)] for s in range(shards)])
    now = list(old)

    def move(block: tuple[int, int], s: int, t: int) -> None:
        size = blocks[t][block] = blocks[s].pop(block)
        now[s] -= size
        now[t] += size

    for (s, t), amount in sorted(flow.items()):
        if s != t:
            for block, size in sorted(((b, z) for b, z in blocks[s].items() if b[0] == s), key=lambda x: (-x[1], x[0])):
                if size <= amount:
                    move(block, s, t)
                    amount -= size
    # Whole blocks seldom make up a flow to the byte: even out what is left, as long as the largest and smallest shard get closer.
    for _ in range(64 * shards):
        s, t = int(np.argmax(now)), int(np.argmin(now))
        apart = now[s] - now[t]
        fitting = [(abs(apart - 2 * z), b) for b, z in blocks[s].items() if 0 < z < apart]
        if not fitting:
            break
        move(min(fitting)[1], s, t)
    return {b: t for t in range(shards) for b in blocks[t] if b[0] != t}


def row_size(text: Column) -> Column:
    """The bytes a text takes, and one for its end; null takes that one only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def reshard(docs: DataFrame, folder: str, shards: int = 16, blocks: int = BLOCKS) -> DataFrame:
    """Spread the rows of a table of files evenly over `shards` shards, and say where each row lies.

    docs is read from files. At first each file belongs to a shard by the hash of
    its name. Shards that have to give rows away are written anew under `folder`;
    the files of the others stay. Returns the columns of docs with `shard` and
    `slot`, the row's place in its shard, without gaps from 0; columns of these
    names are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    own = [F.col(f"`{c}`") for c in kept]
    # Names for the columns needed on the way, which no column of docs has.
    block, target, file, start = (free_name(docs, name) for name in ("block", "target", "file", "start"))
    old = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(shards)).cast("int")
    block_of = F.pmod(F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))), F.lit(blocks)).cast("int")
    placed = docs.select(*own, old.alias("shard"), F.struct("_metadata.file_path", "_metadata.row_index").alias("slot"))
    sizes = placed.groupBy("shard", block_of.alias(block)).agg(F.sum(row_size(F.col("text"))).alias("size")).collect()
    moves = plan_moves({(r["shard"], r[block]): r["size"] for r in sizes}, shards)
    losing = sorted({s for s, _ in moves})
    if losing:
        # At most one row for each block, so this is small whatever the data.
        targets = spark.createDataFrame([(s, b, t) for (s, b), t in moves.items()], f"shard int, {block} int, {target} int")
        affected = placed.drop("slot").where(F.col("shard").isin(losing)).withColumn(block, block_of)
        moved = affected.join(F.broadcast(targets), ["shard", block], "left").select(*own, F.coalesce(target, "shard").alias("shard"))
        moved.write.partitionBy("shard").parquet(f"{folder}/rewritten")
        rewritten = spark.read.schema(moved.schema).parquet(f"{folder}/rewritten").select(*own, "shard", F.struct("_metadata.file_path", "_metadata.row_index").alias("slot"))
        placed = placed.where(~F.col("shard").isin(losing)).unionByName(rewritten)
    files = placed.groupBy("shard", F.col("slot.file_path").alias(file)).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy(file).rowsBetween(Window.unboundedPreceding, -1))
    # One row for each file. Spark knows its size once it is stored, and broadcasts it unless it is large, so no text is shuffled.
    starts = stored(files.select("shard", file, F.coalesce(before, F.lit(0)).alias(start)))
    return placed.withColumn(file, F.col("slot.file_path")).join(starts, ["shard", file]).select(*own, "shard", (F.col(start) + F.col("slot.row_index")).alias("slot"))
