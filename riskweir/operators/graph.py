"""Connected components and temporal reachability on the account transfer graph, at any depth.

Both algorithms alternate two steps: each task traverses its local edges in bounded chunks, then a
join propagates the results across partitions. Each iteration materializes a smaller intermediate
table for the next, so lineage stays short and losing an executor costs only one task.
"""

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from riskweir.functions.features import is_external, is_scorable
from riskweir.operators.skew import Lookup
from riskweir.schemas import FLAG, LONG, TEXT, layout
from riskweir.sources.storage import materialize, materialize_with_metrics

# Placeholder values that exports use for a missing account ID.
NOT_ACCOUNTS = ("", "NaN")
CHUNK_ROWS = 1_000_000

_TRANSFER = layout(a=TEXT, b=TEXT, at=LONG, copies=LONG, reached=FLAG)
_NEVER = np.iinfo(np.int64).max


def is_account(name: str) -> Column:
    """Return whether the column holds an account ID rather than a missing-value placeholder."""
    return ~col(name).isin(*NOT_ACCOUNTS)


def is_link() -> Column:
    """Return whether a transaction is a scorable transfer between two different accounts."""
    is_transfer = (
        is_scorable() & (col("transaction_type") == "TRANSFER") & is_external()
    )
    return is_transfer & is_account("user_id") & is_account("destination_id")


def account_groups(decisions: DataFrame) -> DataFrame:
    """Return linked accounts with their component's minimum ID, size, transfer and block counts."""
    edges = materialize(
        decisions.filter(is_link())
        .groupBy(col("user_id").alias("a"), col("destination_id").alias("b"))
        .agg(count("*").alias("transfers"), count_if("blocked").alias("blocked"))
    )
    components = connected_components(edges.select("a", "b"))
    sender_stats = edges.groupBy(col("a").alias("node")).agg(
        F.sum("transfers").alias("transfers"), F.sum("blocked").alias("blocked")
    )
    component_stats = (
        components.join(sender_stats, "node", "left")
        .groupBy("root")
        .agg(
            F.min("node").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("transfers").alias("group_transfers"),
            F.sum("blocked").alias("group_blocked"),
        )
    )
    accounts = Lookup(component_stats, ["root"]).join(components)
    return accounts.drop("root").withColumnRenamed("node", "account_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to the ``root`` of its component.

    Each iteration contracts every node into the lowest-ranked node that any task can connect it to.
    Ranks are rehashed per iteration, so even a long path shrinks by a constant factor each time.
    """
    node_type = edges.schema["a"].dataType
    mappings = []
    candidate_schema = layout(node=node_type, root=node_type, rank=LONG)
    while True:
        edges, metrics = materialize_with_metrics(edges, edges=count("*"))
        num_partitions = 1 + metrics["edges"] // CHUNK_ROWS
        ranks = {
            f"{endpoint}_rank": xxhash64(endpoint, lit(len(mappings)))
            for endpoint in "ab"
        }
        candidates = (
            edges.coalesce(num_partitions)
            .withColumns(ranks)
            .mapInArrow(_find_local_roots, candidate_schema)
        )
        mapping = Lookup(
            candidates.groupBy("node").agg(min_by("root", "rank").alias("root")),
            ["node"],
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        relabelled = mapping.join(
            mapping.join(edges, node="a", root="new_a"), node="b", root="new_b"
        )
        endpoints = least("new_a", "new_b").alias("a"), greatest(
            "new_a", "new_b"
        ).alias("b")
        edges = relabelled.filter("new_a != new_b").select(*endpoints).distinct()

    resolved = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = resolved.join(
            previous_mapping.table, "left", node="root", root="later"
        )
        resolved = Lookup(
            joined.select("node", coalesce("later", "root").alias("root")), ["node"]
        )
    return resolved.table


def exposed_accounts(transactions: DataFrame, critical_users: DataFrame) -> DataFrame:
    """Return accounts reachable by transfers from ``critical_users`` (``user_id``, ``since``).

    A transfer exposes its receiver at its own timestamp, however early the sender was exposed. Its
    state is therefore final once it is ``reached``, or once its sender has no earlier incoming
    transfers pending.
    """
    transfers = (
        transactions.filter(is_link() & (col("amount") > 0))
        .groupBy(
            col("user_id").alias("a"),
            col("destination_id").alias("b"),
            unix_micros("created_at").alias("at"),
        )
        .agg(count("*").alias("copies"), lit(False).alias("reached"))
    )
    seeds = critical_users.filter(is_account("user_id")).select(
        lit(None), "user_id", unix_micros("since"), lit(0), lit(True)
    )
    metric_exprs = {"reached": count_if("reached"), "open": count_if(~col("reached"))}
    frontier, metrics = materialize_with_metrics(transfers.union(seeds), **metric_exprs)
    reached_dfs = [frontier.filter("reached")]
    should_continue = True
    while should_continue:
        earliest_incoming = frontier.groupBy(col("b").alias("a")).agg(
            F.min("at").alias("possible_from"),
            F.min(when(col("reached"), col("at"))).alias("exposed_from"),
        )
        pending = Lookup(earliest_incoming, ["a"]).join(frontier.filter("NOT reached"))
        # Paths run forward in time, so range-partition by time to co-locate nearby transfers.
        # A path then takes one iteration per chunk that it crosses, regardless of its hop count.
        num_partitions = 1 + 5 * metrics["open"] // (4 * CHUNK_ROWS)
        candidates = pending.filter("at >= possible_from")
        by_time = candidates.repartitionByRange(
            num_partitions, "at", "a", "b"
        ).sortWithinPartitions("at")
        frontier, metrics = materialize_with_metrics(
            by_time.mapInArrow(_propagate_exposure, _TRANSFER), **metric_exprs
        )
        reached_dfs.append(frontier.filter("reached"))
        should_continue = metrics["reached"] > 0 and metrics["open"] > 0

    return (
        reduce(DataFrame.union, reached_dfs)
        .groupBy(col("b").alias("account_id"))
        .agg(
            timestamp_micros(F.min("at")).alias("exposed_from"),
            bool_or(col("a").isNull()).alias("is_critical"),
            F.sum("copies").alias("exposed_transfers"),
        )
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= CHUNK_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _index_nodes(edges: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    return endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches):
        nodes, a, b = _index_nodes(edges)
        rank = np.empty(len(nodes), np.int64)
        rank[a], rank[b] = edges["a_rank"], edges["b_rank"]
        rank_order = np.argsort(rank)
        position = np.argsort(rank_order)
        a = position[a]
        b = position[b]
        parent = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        root = rank_order[parent[position]]
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(root), "rank": rank[root]}
        )


def _propagate_exposure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for transfers in _coalesce_batches(batches):
        nodes, sender, receiver = _index_nodes(transfers)
        at = transfers["at"].to_numpy()
        exposed_from = np.full(len(nodes), _NEVER)
        exposed_from[sender] = transfers["exposed_from"].fill_null(_NEVER)
        reached = _find_reachable_transfers(sender, receiver, at, exposed_from)
        yield transfers.select(_TRANSFER.names[:-1]).append_column(
            "reached", pa.array(reached)
        )


def _find_reachable_transfers(
    sender: np.ndarray, receiver: np.ndarray, at: np.ndarray, exposed_from: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of reachable transfers.

    Uses a Dijkstra-style search that visits each account once, in order of earliest exposure.
    """
    order = np.argsort(sender)
    offsets = np.searchsorted(sender[order], np.arange(len(exposed_from) + 1)).tolist()
    times = at[order].tolist()
    receivers = receiver[order].tolist()
    earliest = exposed_from.tolist()
    heap = sorted((time, node) for node, time in enumerate(earliest) if time != _NEVER)
    while heap:
        exposure_time, node = heappop(heap)
        if exposure_time > earliest[node]:
            continue
        for edge_index in range(offsets[node], offsets[node + 1]):
            time, neighbour = times[edge_index], receivers[edge_index]
            if exposure_time <= time < earliest[neighbour]:
                earliest[neighbour] = time
                heappush(heap, (time, neighbour))
    return np.array(earliest)[sender] <= at
