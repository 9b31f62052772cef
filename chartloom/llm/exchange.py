"""Corpus-wide aggregation by key, with the results joined back to the documents.

Counting words or windows and joining the counts back would shuffle one row per occurrence, twice,
and send every occurrence of a hot key to one task. Instead, documents are packed into blocks of
bounded size. Each block pre-aggregates its keys and sends one message per shard of the key space,
and each shard replies with only the values, in request order. A key therefore reaches its shard
once per block however often it occurs, and neither ids nor positions are shuffled.

With a very large number of blocks, messages would shrink to single keys, and the shard of a hot key
would still receive one from every block. In that case messages are routed through relays that
partially aggregate them, limiting each task's fan-in and fan-out to roughly the square root of the
number of blocks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from chartloom.llm.arrays import (
    to_binary_array,
    rebatch_by_text_bytes,
    factorize,
    flatten_bytes,
    mix64,
)
from chartloom.sources.scratch import materialize_with_metric

# Session config for the maximum number of blocks that send messages directly, without relays.
DIRECT_BLOCKS_CONFIG_KEY = "spark.chartloom.directBlocks"
_DEFAULT_DIRECT_BLOCKS = 1 << 15

BLOCK_BYTES = 4 << 20
REPLY_SCHEMA = "block BIGINT, shard BIGINT, values BINARY"
_MESSAGE_SCHEMA = "shard BIGINT, keys BINARY, values BINARY"
_HALF_WORD_BITS = np.uint64(32)


class BlockKeyIndex:
    """An index of the keys requested by one block. Keys are 64-bit values, or rows of them.

    The same keys produce the same index in any task, so a block can rebuild it to decode replies.
    """

    def __init__(self, keys: np.ndarray):
        self._slots, self._keys = factorize(keys)
        first_column = self._keys if keys.ndim == 1 else self._keys[:, 0]
        sort_keys = mix64(
            first_column
        ) >> _HALF_WORD_BITS << _HALF_WORD_BITS | np.arange(
            len(first_column), dtype=np.uint64
        )
        sort_keys.sort()
        self._routes = sort_keys >> _HALF_WORD_BITS
        self._order = sort_keys.astype(np.uint32)

    def parcels(
        self, values: np.ndarray | int, reducer: np.ufunc, num_shards: int
    ) -> pa.Table:
        """Aggregate the values by key and return one message row per non-empty shard."""
        aggregated = _merged(self._slots, len(self._keys), values, reducer)
        shard_ids, shard_starts = np.unique(
            self._routes * np.uint64(num_shards) >> _HALF_WORD_BITS, return_index=True
        )
        offsets = np.append(shard_starts, len(aggregated))
        return pa.table(
            {
                "shard": shard_ids.astype(np.int64),
                "keys": to_binary_array(self._keys[self._order], offsets),
                "values": to_binary_array(aggregated[self._order], offsets),
            }
        )

    def spread(self, reply_values: np.ndarray) -> np.ndarray:
        """Return the reply value for each input key, in the original order."""
        values_by_code = np.empty_like(reply_values)
        values_by_code[self._order] = reply_values
        return values_by_code[self._slots]


class DocumentBlocks:
    """Documents packed into compressed blocks of about `block_bytes` of text.

    Blocks are materialized once, so block ids and positions within a block stay valid after
    executor loss, regardless of the document ids.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        packed_df = docs.mapInArrow(
            functools.partial(_pack_blocks, block_bytes=block_bytes),
            "documents BINARY, bytes BIGINT",
        )
        blocks_df = packed_df.withColumn("block", monotonically_increasing_id())
        materialized_df, total_bytes = materialize_with_metric(
            blocks_df, F.sum("bytes")
        )
        self._rows = materialized_df.select("block", "documents")
        # Scale the shard count with the corpus so a shard receives about as much as a block sends.
        min_shards = math.ceil((total_bytes or 1) / block_bytes)
        max_direct_blocks = docs.sparkSession.conf.get(
            DIRECT_BLOCKS_CONFIG_KEY, str(_DEFAULT_DIRECT_BLOCKS)
        )
        self._districts = (
            1
            if min_shards <= int(max_direct_blocks)
            else math.ceil(math.sqrt(min_shards))
        )
        self.shards = math.ceil(min_shards / self._districts) * self._districts

    def map(
        self, map_fn: Callable[..., pa.Table], schema: str, *replies: DataFrame
    ) -> DataFrame:
        """Apply `map_fn(documents, *reply_values)` to each block and append a `block` column."""
        topics = range(len(replies))
        schema = f"{schema}, block BIGINT"

        def process_block(
            block: pa.Table | pa.RecordBatch, block_replies: pa.Table | None
        ) -> pa.Table:
            documents = pa.ipc.open_stream(
                block["documents"][0].as_buffer()
            ).read_next_batch()
            rows = map_fn(
                documents,
                *[_read_topic_replies(block_replies, topic) for topic in topics],
            )
            return rows.append_column("block", pa.repeat(block["block"][0], len(rows)))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from process_block(
                        batch.slice(row_index, 1), None
                    ).to_batches()

        if not replies:
            return self._rows.mapInArrow(process_partition, schema)
        tagged_replies = [
            reply.withColumn("topic", lit(topic)) for topic, reply in enumerate(replies)
        ]
        replies_by_block = functools.reduce(
            DataFrame.unionByName, tagged_replies
        ).groupBy("block")
        return (
            self._rows.groupBy("block")
            .cogroup(replies_by_block)
            .applyInArrow(process_block, schema)
        )

    def ask(
        self, extract_fn: Callable[..., tuple], reducer: np.ufunc, *replies: DataFrame
    ) -> ShardMessages:
        """Shard the keys and values returned by `extract_fn(documents, *reply_values)`.

        `reducer` is `np.add` or `np.minimum`, and combines values that share a key.
        """
        num_ranges = self.shards // self._districts

        def build_messages(
            documents: pa.RecordBatch, *reply_values: np.ndarray
        ) -> pa.Table:
            keys, values = extract_fn(documents, *reply_values)
            return BlockKeyIndex(keys).parcels(values, reducer, num_ranges)

        messages_df = self.map(build_messages, _MESSAGE_SCHEMA, *replies)
        if self._districts == 1:
            return ShardMessages(messages_df, reducer)
        return RelayedShardMessages(messages_df, reducer, self._districts, num_ranges)


class ShardMessages:
    """The key-value messages from all blocks, grouped by shard."""

    def __init__(self, rows: DataFrame, reducer: np.ufunc):
        self._by_shard = rows.groupBy("shard")
        self._merge = reducer

    def merged(self) -> DataFrame:
        """Return replies containing each key's corpus-wide aggregate."""
        reducer = self._merge

        def reply_with_totals(messages: pa.Table) -> pa.Table:
            codes, _, values = _totals(messages, reducer)
            return _build_replies(messages, values[codes])

        return self._by_shard.applyInArrow(reply_with_totals, REPLY_SCHEMA)

    def totals(self) -> DataFrame:
        """Return one row per 64-bit `key`, with its `shard` and corpus-wide aggregate `value`."""
        reducer = self._merge

        def aggregate_shard(messages: pa.Table) -> pa.Table:
            _, keys, values = _totals(messages, reducer)
            shard_ids = pa.repeat(messages["shard"][0], len(keys))
            return pa.table(
                {"shard": shard_ids, "key": keys.view(np.int64), "value": values}
            )

        return self._by_shard.applyInArrow(
            aggregate_shard, "shard BIGINT, key BIGINT, value BIGINT"
        )

    def looked_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return replies from a lookup table with the rows of `totals` and any 64-bit `value`."""

        def reply_from_lookup(messages: pa.Table, rows: pa.Table) -> pa.Table:
            requested_keys = flatten_bytes(messages["keys"])[0].view(np.int64)
            indices = pc.index_in(requested_keys, rows["key"].combine_chunks())
            return _build_replies(messages, rows["value"].take(indices).to_numpy())

        return self._by_shard.cogroup(lookup_df.groupBy("shard")).applyInArrow(
            reply_from_lookup, REPLY_SCHEMA
        )


class RelayedShardMessages(ShardMessages):
    """Messages addressed to shard ranges and partially aggregated by relays.

    Blocks are hash-partitioned into groups, each with one relay per range. A relay appears as a
    single block to the shards in its range, and routes their replies back to the source blocks.
    """

    def __init__(
        self, rows: DataFrame, reducer: np.ufunc, num_groups: int, num_ranges: int
    ):
        def combine_messages(messages: pa.Table) -> pa.Table:
            keys, values = _decode_messages(messages.sort_by("block"))
            combined = BlockKeyIndex(keys).parcels(
                values, reducer, num_ranges * num_groups
            )
            return combined.append_column(
                "block", pa.repeat(messages["relay"][0], len(combined))
            )

        relay_id = pmod(xxhash64("block"), lit(num_groups)) * num_ranges + col("shard")
        self._by_relay = rows.withColumn("relay", relay_id).groupBy("relay")
        forwarded_df = self._by_relay.applyInArrow(
            combine_messages, f"{_MESSAGE_SCHEMA}, block BIGINT"
        )
        super().__init__(forwarded_df, reducer)

    def merged(self) -> DataFrame:
        return self._shared_out(super().merged())

    def looked_up(self, lookup_df: DataFrame) -> DataFrame:
        return self._shared_out(super().looked_up(lookup_df))

    def _shared_out(self, replies: DataFrame) -> DataFrame:
        def route_replies(messages: pa.Table, shard_replies: pa.Table) -> pa.Table:
            # Shuffle order is nondeterministic, so sort to rebuild the index used for forwarding.
            messages = messages.sort_by("block")
            return _build_replies(
                messages,
                BlockKeyIndex(_decode_messages(messages)[0]).spread(
                    _concat_in_shard_order(shard_replies)
                ),
            )

        return self._by_relay.cogroup(replies.groupBy("block")).applyInArrow(
            route_replies, REPLY_SCHEMA
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for documents in rebatch_by_text_bytes(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
            writer.write_batch(documents)
        serialized = sink.getvalue().to_pybytes()
        yield pa.record_batch({"documents": [serialized], "bytes": [documents.nbytes]})


def _merged(
    codes: np.ndarray, num_keys: int, values: np.ndarray | int, reducer: np.ufunc
) -> np.ndarray:
    aggregated = np.full(
        num_keys, 0 if reducer is np.add else np.iinfo(np.int64).max, np.int64
    )
    reducer.at(aggregated, codes, np.asarray(values, np.int64))
    return aggregated


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = flatten_bytes(messages["values"])[0].view(np.int64)
    keys = flatten_bytes(messages["keys"])[0].view(np.uint64)
    return keys if len(keys) == len(values) else keys.reshape(len(values), -1), values


def _totals(
    messages: pa.Table, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, values = _decode_messages(messages)
    codes, distinct_keys = factorize(keys)
    return codes, distinct_keys, _merged(codes, len(distinct_keys), values, reducer)


def _build_replies(messages: pa.Table, values: np.ndarray) -> pa.Table:
    offsets = flatten_bytes(messages["values"])[1] // values.itemsize
    return messages.select(["block", "shard"]).append_column(
        "values", to_binary_array(values, offsets)
    )


def _read_topic_replies(replies: pa.Table, topic: int) -> np.ndarray:
    return _concat_in_shard_order(replies.filter(pc.equal(replies["topic"], topic)))


def _concat_in_shard_order(replies: pa.Table) -> np.ndarray:
    return flatten_bytes(replies.sort_by("shard")["values"])[0].view(np.int64)
