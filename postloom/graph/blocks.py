"""Iterative message passing over a graph without reshuffling the edges on each iteration.

Nodes are indexed and partitioned into blocks of bounded size. Each block's edges are packed into arrays once and
cached in its partition. In each iteration, a block sends each peer block one array, with one value per local node
that has a neighbour in that peer. A high-degree node's value is therefore sent once per block, not once per edge.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from postloom.storage.scratch import materialize, materialize_and_measure

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 3_000_000
# Smaller blocks do not justify the overhead of a separate task.
_MIN_EDGES_PER_BLOCK = 200_000
_ITERATIONS_PER_QUERY = 6
# A node index holds the block id in its high bits and the index within the block in this many low bits.
_LOCAL_INDEX_BITS = 33
_ARRAY_DTYPES = {
    "n_heard": np.int32,
    "sources": np.int32,
    "inward": np.bool_,
    "n_told": np.int32,
    "told": np.int32,
}
_MESSAGE_SCHEMA = "block int, sender int, payload binary, n_active bigint"
# Sentinel sender id for the message that carries a block's own state to the next iteration.
_STATE_SENDER_ID = -1


class EdgeMessages(NamedTuple):
    """Per-edge arrays: the receiving ``node``'s local index, the ``value``, and whether the edge is ``inward``."""

    node: np.ndarray
    value: np.ndarray
    inward: np.ndarray


class BlockGraph:
    """A block-partitioned graph whose ``edges`` are directed from their first column to their second.

    ``nodes`` must be distinct and include every endpoint. Messages follow the edge direction, or go in both
    directions if ``both_ways`` is set. Use as a context manager to unpersist the cached blocks on exit.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, n_edges: int, both_ways: bool = False
    ):
        parallelism = min(
            edges.sparkSession.sparkContext.defaultParallelism,
            n_edges // _MIN_EDGES_PER_BLOCK,
        )
        self.n_blocks = n_blocks = max(parallelism, n_edges // EDGES_PER_BLOCK + 1)
        partitioned_nodes = (
            nodes.toDF("node")
            .repartition(n_blocks, "node")
            .sortWithinPartitions("node")
        )
        self.numbers = materialize(
            partitioned_nodes.withColumn("number", F.monotonically_increasing_id())
        )
        indexed_edges = self.numbered(
            self.numbered(edges.toDF("other", "node")).toDF("other", "node")
        )
        self.edges = materialize(indexed_edges.select("node", "other"))
        endpoints = self.edges.selectExpr(
            "stack(2, node, other, false, other, node, true) AS (node, other, inward)"
        )
        schema = ", ".join(["block int", *(f"{name} binary" for name in _ARRAY_DTYPES)])
        packed = self._by_block(_with_block_id(endpoints)).applyInArrow(
            lambda table: _pack_block(table, n_blocks, both_ways), schema
        )
        self.packed = packed.repartitionById(n_blocks, "block").persist()
        self.packed.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.packed.unpersist()

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Replace each ``node`` id with its index and make it the first column."""
        other_columns = [name for name in rows.columns if name != "node"]
        return rows.join(self.numbers.hint("shuffle_hash"), "node").select(
            F.col("number").alias("node"), *other_columns
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """Map each ``node`` index back to its original id. This is the inverse of ``numbered``."""
        joined = rows.withColumnRenamed("node", "number").join(
            self.numbers.hint("shuffle_hash"), "number"
        )
        return joined.select(rows.columns)

    def iterate(
        self,
        state: DataFrame,
        send: Callable[[np.ndarray], np.ndarray],
        update: Callable[[np.ndarray, EdgeMessages], None],
        max_iterations: int = sys.maxsize,
    ) -> tuple[DataFrame, int]:
        """Iterate until no node is ``active`` or ``max_iterations`` is reached. Return the state and active node count.

        ``state`` has one row per indexed ``node``, with non-null numeric and boolean columns. Both callbacks receive a
        block's state as a record array: ``send`` returns each node's outgoing value, and ``update`` mutates the array.
        """
        fields = [field for field in state.schema if field.name != "node"]
        state_dtype = np.dtype(
            [
                (field.name, to_arrow_type(field.dataType).to_pandas_dtype())
                for field in fields
            ]
        )

        def build_initial_messages(rows: pa.Table, packed: pa.Table) -> pa.Table:
            rows, block_state = rows.sort_by("node"), np.empty(len(rows), state_dtype)
            for name in state_dtype.names:
                block_state[name] = rows[name].to_numpy()
            return _build_messages(
                rows["block"][0].as_py(),
                block_state,
                send(block_state),
                _unpack_block(packed),
            )

        def run_superstep(inbox: pa.Table, packed: pa.Table) -> pa.Table:
            state_buffer, *peer_buffers = (
                payload.as_buffer() for payload in inbox.sort_by("sender")["payload"]
            )
            block_state = np.frombuffer(state_buffer, state_dtype).copy()
            arrays = _unpack_block(packed)
            value_template = send(block_state[:0])
            values = np.frombuffer(
                b"".join(peer_buffers), value_template.dtype
            ).reshape(-1, *value_template.shape[1:])
            receivers = np.repeat(np.arange(len(arrays["n_heard"])), arrays["n_heard"])
            update(
                block_state,
                EdgeMessages(
                    receivers, values.take(arrays["sources"], axis=0), arrays["inward"]
                ),
            )
            return _build_messages(
                inbox["block"][0].as_py(), block_state, send(block_state), arrays
            )

        def decode_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(
                    batch["block"].to_pylist(), batch["payload"], strict=True
                ):
                    block_state = np.frombuffer(payload.as_buffer(), state_dtype)
                    columns = {
                        name: block_state[name].copy() for name in state_dtype.names
                    }
                    yield pa.record_batch(
                        {
                            "node": (block << _LOCAL_INDEX_BITS)
                            + np.arange(len(block_state)),
                            **columns,
                        }
                    )

        messages = self._exchange(_with_block_id(state), build_initial_messages)
        while True:
            for _ in range(min(max_iterations, _ITERATIONS_PER_QUERY)):
                messages = self._exchange(messages, run_superstep)
                max_iterations = max_iterations - 1
            messages, metrics = materialize_and_measure(
                messages, n_active=F.sum("n_active")
            )
            if not (metrics["n_active"] and max_iterations):
                schema = state.select("node", *state_dtype.names).schema
                state_messages = messages.where(F.col("sender") == _STATE_SENDER_ID)
                return (
                    materialize(state_messages.mapInArrow(decode_state, schema)),
                    metrics["n_active"] or 0,
                )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.n_blocks, "block").groupBy("block")

    def _exchange(
        self, rows: DataFrame, process_block: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        packed = self.packed.toDF("home", *_ARRAY_DTYPES).groupBy("home")
        return (
            self._by_block(rows)
            .cogroup(packed)
            .applyInArrow(process_block, _MESSAGE_SCHEMA)
        )


def _with_block_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.shiftright("node", _LOCAL_INDEX_BITS).cast("int"))


def _pack_block(ends: pa.Table, n_blocks: int, both_ways: bool) -> pa.Table:
    """Build a block's routing arrays: each edge's offset in the received values, and the nodes to send to each block.

    Sender and receiver both order a message's nodes by ascending index, so the payload only needs the values.
    """
    local_indices = ends["node"].to_numpy() & ((1 << _LOCAL_INDEX_BITS) - 1)
    neighbours = ends["other"].to_numpy()
    inward = ends["inward"].to_numpy()
    receive_indices = np.flatnonzero(inward | both_ways)
    send_mask = ~inward | both_ways
    receive_indices = receive_indices[np.argsort(local_indices[receive_indices])]
    routes = np.sort(
        neighbours[send_mask] >> _LOCAL_INDEX_BITS << _LOCAL_INDEX_BITS
        | local_indices[send_mask]
    )
    routes = routes[np.diff(routes, prepend=-1) > 0]
    arrays = {
        "n_heard": np.bincount(local_indices[receive_indices]),
        "sources": np.unique(neighbours[receive_indices], return_inverse=True)[1],
        "inward": inward[receive_indices],
        "n_told": np.bincount(routes >> _LOCAL_INDEX_BITS, minlength=n_blocks),
        "told": routes & ((1 << _LOCAL_INDEX_BITS) - 1),
    }
    columns = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"block": ends["block"][:1], **columns})


def _unpack_block(packed: pa.Table) -> dict[str, np.ndarray]:
    """Deserialize a block's routing arrays. A block without edges has no packed row and yields empty arrays."""
    return {
        n: np.frombuffer(packed[n][0].as_buffer() if len(packed) else b"", dtype)
        for n, dtype in _ARRAY_DTYPES.items()
    }


def _build_messages(
    block: int,
    block_state: np.ndarray,
    values: np.ndarray,
    arrays: dict[str, np.ndarray],
) -> pa.Table:
    payloads = np.split(values[arrays["told"]], arrays["n_told"].cumsum())
    peers = np.flatnonzero(arrays["n_told"])
    return pa.table(
        {
            "block": pa.array([block, *peers], pa.int32()),
            "sender": pa.array([_STATE_SENDER_ID] + [block] * len(peers), pa.int32()),
            "payload": [
                block_state.tobytes(),
                *(payloads[peer].tobytes() for peer in peers),
            ],
            "n_active": [int(block_state["active"].sum())] + [0] * len(peers),
        }
    )
