"""Write a corpus as token sequences in the order a trainer will read them.

Documents, each terminated by an end id, are concatenated into one stream and split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot, which any task
can compute without a lookup table or a sort. Slot ranges are written as fixed-stride shard files,
so a trainer reads them sequentially and can resume at any slot with one seek. The output depends
only on the documents and the key, not on how the input is partitioned or ordered.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, xxhash64

from roomtide.llm.arrays import (
    mix64,
    lengths_to_offsets,
    run_offsets,
    expand_ranges,
    stable_argsort,
)
from roomtide.llm.bpe import Tokenizer
from roomtide.llm.documents import (
    BroadcastValue,
    disable_broadcast,
    row_key,
    text_bytes,
)
from roomtide.llm.files import unique_file_ids, creating, open_file
from roomtide.llm.packs import PACK_BYTES, PackStore
from roomtide.llm.texts import Texts, to_list_array, text_chunks
from roomtide.sources.scratch import create_scratch_folder, store
from roomtide.sources.storage import Location

_FEISTEL_ROUNDS = 6
# Documents are ranked within 2 ** _RANGE_BITS ranges of their keyed hash.
_RANGE_BITS = 14
_READ_BYTES = 8 << 20
_SLOT_SCHEMA = "slot long, shard long, byte_offset long, sequence_no long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``range(size)``.

    A Feistel network permutes the smallest covering domain with an even bit width. Out-of-range
    results are permuted again (cycle walking), which takes fewer than four iterations on average
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
    """

    size: int
    key: int

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.key).encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class TrainingShards:
    """Layout of the shard files in ``folder``, which hold a stream of ``tokens`` token ids.

    The stream's last sequence is padded with ``end_id``, and the last shard may be partial.
    """

    folder: str
    tokens: int
    sequence_length: int
    shard_sequences: int
    end_id: int
    key: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TrainingShards":
        """Load the layout of ``folder``. It is written last, so this fails on incomplete output."""
        return cls(
            **Location(spark, folder).read_json("layout.json") | {"folder": folder}
        )

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def dtype(self) -> np.dtype:
        return _token_dtype(self.end_id)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.dtype.itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's number in the stream to its slot."""
        return Permutation(self.sequences, self.key)

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.bin"

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``[start, stop)`` as matrices of a few MB, without Spark."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard, row = divmod(start, self.shard_sequences)
            count = min(
                stop - start, self.shard_sequences - row, _READ_BYTES // self.stride + 1
            )
            with open_file(self.path(shard)) as file:
                file.seek(row * self.stride)
                data = file.read_buffer(count * self.stride)
            yield np.frombuffer(data, self.dtype).reshape(count, self.sequence_length)
            start += count

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``slot`` with its file location, sequence number and token ``ids``."""

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                start_slot = shard * self.shard_sequences
                for rows in self.read(start_slot, start_slot + self.shard_sequences):
                    slots = np.arange(start_slot, start_slot := start_slot + len(rows))
                    seq_nos = self.order.backward(slots)
                    remaining_tokens = self.tokens - seq_nos * self.sequence_length
                    data = Texts(rows.tobytes(), np.arange(len(rows) + 1) * self.stride)
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "shard": np.full(len(rows), shard),
                            "byte_offset": slots % self.shard_sequences * self.stride,
                            "sequence_no": seq_nos,
                            "n_tokens": np.minimum(
                                remaining_tokens, self.sequence_length
                            ),
                            "ids": data.to_arrow(),
                        }
                    )

        shards = spark.range(self.shards, numPartitions=max(self.shards, 1))
        return disable_broadcast(shards.mapInArrow(read_shards, _SLOT_SCHEMA))


def write_training_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
) -> TrainingShards:
    """Tokenize ``docs`` and write them to the new ``folder`` in an order seeded by ``key``.

    Documents in the stream are ordered by a keyed hash of id and text. A null or empty text adds
    only the end id, duplicate rows are all written, and empty input produces no shard files.
    A null id is hashed like any other, and other columns are ignored.
    """
    spark = docs.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    # Peak disk usage is three copies of the token ids: packs, shuffle files and shards.
    packs = PackStore(create_scratch_folder(spark), level=7)
    positions, n_tokens = _assign_stream_positions(
        store(_encode_into_packs(docs, tokenizer, packs)), key
    )
    layout = TrainingShards(
        folder, n_tokens, sequence_length, shard_sequences, tokenizer.size, key
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.full(shard_sequences * sequence_length, layout.end_id, layout.dtype)
        for payload in (row for batch in batches for row in batch.to_struct_array()):
            shard = payload["shard"].as_py()
            targets = expand_ranges(
                *(payload[name].values.to_numpy() for name in ("targets", "lengths"))
            )
            ids[targets] = np.frombuffer(
                zstandard.decompress(payload["ids"].as_py()), layout.dtype
            )
        with creating(layout.path(shard)) as stream:
            stream.write(
                ids[: (layout.sequences - shard * shard_sequences) * sequence_length]
            )
        yield pa.record_batch({"shard": [shard]})

    if n_tokens:
        schema = "shard int, targets array<int>, lengths array<int>, ids binary"
        payloads = packs.visit(
            positions,
            lambda pack, rows: _split_pack_by_shard(pack, rows, layout),
            schema,
        )
        payloads.repartitionById(layout.shards, "shard").mapInArrow(
            write_shard, "shard long"
        ).count()
    Location(spark, folder).create_json("layout.json", asdict(layout))
    return layout


def _token_dtype(end_id: int) -> np.dtype:
    return np.dtype("<u2" if end_id < 1 << 16 else "<u4")


def _encode_into_packs(
    docs: DataFrame, tokenizer: Tokenizer, packs: PackStore
) -> DataFrame:
    """Tokenize ``docs``, write the token ids to packs, and return each document's location."""
    tokenizer_bc = BroadcastValue(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_id = tokenizer_bc.value.size
        for chunk, pack_id in zip(text_chunks(batches, PACK_BYTES), unique_file_ids()):
            encoded = tokenizer_bc.value.encode(Texts.of(chunk["text"]))
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy().astype(_token_dtype(end_id)),
                offsets[1:],
                end_id,
            )
            packs.write(pack_id, pa.record_batch({"ids": ids}))
            offsets += np.arange(len(offsets))
            locations = {"pack": np.full(len(chunk), pack_id), "start": offsets[:-1]}
            yield pa.record_batch(
                {"row": chunk["row"], **locations, "length": np.diff(offsets)}
            )

    schema = (
        "row struct<doc_id: long, digest: long>, pack long, start long, length long"
    )
    return docs.select(row_key(), text_bytes()).mapInArrow(encode, schema)


def _assign_stream_positions(locations: DataFrame, key: int) -> tuple[DataFrame, int]:
    """Return each document's stream ``position`` (a two-level prefix sum) and the stream length."""
    rank = xxhash64(lit(str(key)), "row")
    ranked = locations.withColumns(
        {"rank": rank, "range": shiftright(rank, 64 - _RANGE_BITS)}
    )
    totals = (
        ranked.groupBy("range")
        .agg(F.sum("length").alias("length"))
        .toArrow()
        .sort_by("range")
    )
    offsets = lengths_to_offsets(totals["length"].to_numpy())
    ranges = pa.table({"range": totals["range"], "base": offsets[:-1]})
    range_window = Window.partitionBy("range").orderBy("rank", "row", "pack", "start")
    position = col("base") + F.sum("length").over(range_window) - col("length")
    joined = ranked.join(
        broadcast(locations.sparkSession.createDataFrame(ranges)), "range"
    )
    return joined.select("pack", "start", "length", position.alias("position")), int(
        offsets[-1]
    )


def _split_pack_by_shard(
    pack: pa.RecordBatch, docs: pa.Table, layout: TrainingShards
) -> pa.Table:
    """Split a pack's documents at sequence boundaries and group the spans by destination shard."""
    starts, lengths, positions = (
        docs[name].to_numpy() for name in ("start", "length", "position")
    )
    seq_len = layout.sequence_length
    ids = pack["ids"].to_numpy()
    n_spans = (positions + lengths - 1) // seq_len - positions // seq_len + 1
    seq_nos = expand_ranges(positions // seq_len, n_spans)
    span_starts = np.maximum(np.repeat(positions, n_spans), seq_nos * seq_len)
    counts = (
        np.minimum(np.repeat(positions + lengths, n_spans), (seq_nos + 1) * seq_len)
        - span_starts
    )
    sources = np.repeat(starts - positions, n_spans) + span_starts
    shards, rows = np.divmod(layout.order.forward(seq_nos), layout.shard_sequences)

    order = stable_argsort(shards)
    offsets = run_offsets(shards[order])
    shard_groups = np.split(order, offsets[1:-1])
    compress = zstandard.ZstdCompressor().compress
    return pa.table(
        {
            "shard": np.int32(shards[order[offsets[:-1]]]),
            "targets": to_list_array(
                offsets, np.int32(rows * seq_len + span_starts % seq_len)[order]
            ),
            "lengths": to_list_array(offsets, np.int32(counts)[order]),
            "ids": [
                compress(ids[expand_ranges(sources[idx], counts[idx])])
                for idx in shard_groups
            ],
        }
    )
