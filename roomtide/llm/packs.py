"""Scratch storage for large rows, addressable by position within Arrow files called packs.

Downstream stages shuffle only positions. A single task receives all positions for a pack and reads
that pack once, sequentially, so the payload itself never goes through a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from roomtide.llm.documents import doc_id, text_bytes
from roomtide.llm.files import unique_file_ids, read_batch, write_batch
from roomtide.llm.texts import text_chunks
from roomtide.sources.scratch import store

# Bytes of text per pack, unless a single document is larger.
PACK_BYTES = 8 << 20


@dataclass(frozen=True)
class PackStore:
    """Arrow batches stored by id in a shared folder, compressed with Zstandard at ``level``."""

    folder: str
    level: int = 3

    def write(self, pack_id: int, batch: pa.RecordBatch) -> None:
        write_batch(
            f"{self.folder}/{pack_id}.arrow", batch, pa.Codec("zstd", self.level)
        )

    def fill(self, docs: DataFrame) -> DataFrame:
        """Write ``doc_id`` and ``text`` to packs. Return each ``pack`` id and text ``length``."""

        def write_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, pack_id in zip(
                text_chunks(batches, PACK_BYTES), unique_file_ids()
            ):
                self.write(pack_id, chunk)
                length = pa.array([chunk["text"].total_values_length], pa.int32())
                yield pa.record_batch({"pack": [pack_id], "length": length})

        return store(
            docs.select(doc_id(), text_bytes()).mapInArrow(
                write_packs, "pack long, length int"
            )
        )

    def visit(
        self,
        df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group ``df`` by ``pack`` and call ``func`` with each pack's contents and its group."""

        def process_group(group: pa.Table) -> pa.Table:
            return func(read_batch(f"{self.folder}/{group['pack'][0]}.arrow"), group)

        # Task cost depends on the packs, so partitions must not be coalesced by shuffle size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            df.repartition(num_partitions, "pack")
            .groupBy("pack")
            .applyInArrow(process_group, schema)
        )
