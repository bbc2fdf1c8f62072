"""Binary storage for a tokenised corpus, with random access to any token and no block decoding.

``FOLDER/segments`` holds the files, whose names sort in document order. The Parquet table ``FOLDER/index`` lists each
``file``, its ``start`` offset in the global token stream and its number of ``tokens``. A file consists of
little-endian 64-bit words followed by a line feed:

    header: magic number, document count, token count
    document table: all ids, then all null flags for those ids, then all token end offsets
    tokens: stored as directly addressable codes (see ``direct_codes``)

Spark's text writer passes the bytes through unchanged. Using it, rather than opening files in tasks, puts the files
under Spark's commit protocol on any file system, so a failed or retried task leaves no partial or duplicate output.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    conv,
    expr,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
    xxhash64,
)

from insightmill.llm import direct_codes
from insightmill.llm.rows import limit_arrow_batch_size, sanitize_text
from insightmill.llm.spans import chunk_texts, slices_by_size
from insightmill.llm.tokenizing import TextEncoder
from insightmill.operators.ordering import with_running_totals
from insightmill.session import get_core_count
from insightmill.storage import files
from insightmill.storage.scratch import materialize

MAGIC = b"DACTOK01"
TOKENS_PER_FILE = 1_000_000
TEXT_BYTES_PER_TASK = 80 << 20

_HEADER_WORDS = 3
_ENCODING_CHUNK_BYTES = 2 << 20
_TOKENS_PER_READ = 1 << 17
_LOOKUP_BUCKET_SIZE = 1 << 22
_LOOKUPS_PER_TASK = 1_000_000


class TokenFile:
    """A single token file, read in place: ``TokenFile(np.memmap(path, mode="r")).tokens.at([7, 99])``."""

    def __init__(self, content: bytes | pa.Buffer | np.ndarray) -> None:
        words = np.frombuffer(content, "<u8", len(content) // 8)
        if words[:1].tobytes() != MAGIC:
            raise ValueError("not a token file")
        doc_table, codes = np.split(words[_HEADER_WORDS:], [3 * int(words[1])])
        doc_ids, null_mask, end_offsets = doc_table.view("<i8").reshape(3, -1)
        self.doc_ids = pa.array(doc_ids.copy(), mask=null_mask.astype(bool))
        self.offsets = np.concatenate([[0], end_offsets])
        self.tokens = direct_codes.DirectCodes(codes)

    @staticmethod
    def build(doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int) -> bytes:
        """Serialize documents to the token file format, appending ``eos_id`` to each."""
        lengths = token_ids.value_lengths().to_numpy()
        tokens = np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
        metadata = [
            [len(doc_ids), len(tokens)],
            doc_ids.fill_null(0),
            doc_ids.is_null(),
            np.cumsum(lengths + 1),
        ]
        return (
            MAGIC
            + np.concatenate(metadata, dtype="<i8").tobytes()
            + direct_codes.encode(tokens)
        )


def _encode_token_files(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[bytes]:
    doc_ids, token_ids = pa.array([], pa.int64()), pa.array([], pa.list_(pa.uint32()))
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _ENCODING_CHUNK_BYTES):
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][chunk]])
            token_ids = pa.concat_arrays(
                [token_ids, encoder.encode(batch["text"][chunk])]
            )
            *full_slices, remainder = slices_by_size(
                token_ids.value_lengths().to_numpy() + 1, tokens_per_file
            )
            yield from (
                TokenFile.build(doc_ids[rows], token_ids[rows], eos_id)
                for rows in full_slices
            )
            doc_ids, token_ids = doc_ids[remainder], token_ids[remainder]
    if len(doc_ids):
        yield TokenFile.build(doc_ids, token_ids, eos_id)


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    segments = (
        spark.read.format("binaryFile")
        .load(files.literal(f"{folder}/segments"))
        .filter("length > 0")
    )
    return segments.select(substring_index("path", "/", -1).alias("file"), "content")


def _write_index(spark: SparkSession, folder: str) -> None:
    token_count_bytes = (
        substring("content", 8 * _HEADER_WORDS - offset, 1) for offset in range(8)
    )
    token_counts = _read_segments(spark, folder).select(
        "file",
        conv(F.hex(concat(*token_count_bytes)), 16, 10).cast("long").alias("tokens"),
        regexp_extract("file", r"^part-(\d+)", 1).cast("int").alias("task"),
        regexp_extract("file", r"c(\d+)\.txt$", 1).cast("int").alias("turn"),
    )
    end_offsets = with_running_totals(
        materialize(token_counts), {"end": "tokens"}, ["task", "turn"]
    )
    end_offsets.selectExpr("file", "end - tokens AS start", "tokens").write.parquet(
        f"{folder}/index"
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode each text with ``tokenizer_json``, append ``eos_id`` and write the token files to a new ``folder``.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by text hash. Rows are not deduplicated,
    and a document without text contains only ``eos_id``. Documents are never split, so a file exceeds
    ``tokens_per_file`` by at most one document. Empty input produces no tokens and an empty index.
    """
    spark = docs.sparkSession
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values between tasks, so those tasks reuse one tokenizer and its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        for content in _encode_token_files(
            batches, broadcast_state.value["encoder"], eos_id, tokens_per_file
        ):
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    tasks_per_core = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_TASK / get_core_count(spark)), 1
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        tasks_per_core * get_core_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    contents = sorted_texts.mapInArrow(build_files, "content binary").select(
        col("content").cast("string")
    )
    with limit_arrow_batch_size(spark):
        contents.write.option("maxRecordsPerFile", 1).text(
            f"{folder}/segments", compression="none", lineSep="\n"
        )
    broadcast_state.unpersist()
    _write_index(spark, folder)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{folder}/index"))


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(batch["content"], batch["start"].to_pylist()):
            token_file = TokenFile(content.as_buffer())
            for rows in slices_by_size(np.diff(token_file.offsets), _TOKENS_PER_READ):
                offsets = token_file.offsets[rows.start : rows.stop + 1]
                tokens = token_file.tokens.between(offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                )
                buffers = [
                    None,
                    pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32)),
                    pa.py_buffer(tokens),
                ]
                token_ids = pa.Array.from_buffers(
                    pa.binary(), len(offsets) - 1, buffers
                )
                columns = [
                    token_file.doc_ids[rows],
                    start + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` token offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    segments = (
        _read_segments(spark, folder)
        .join(_read_index(spark, folder), "file")
        .select("content", "start")
    )
    return segments.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _lookup_token_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start, positions in zip(
            batch["content"], batch["start"].to_pylist(), batch["positions"]
        ):
            tokens = TokenFile(content.as_buffer()).tokens.at(
                positions.values.to_numpy() - start
            )
            yield pa.record_batch(
                {"position": positions.values, "token": tokens.astype(np.int64)}
            )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each distinct ``position`` in the token stream, dropping out-of-range positions."""
    spark = positions.sparkSession
    buckets = expr(
        f"explode(sequence(start div {_LOOKUP_BUCKET_SIZE}, (start + tokens - 1) div {_LOOKUP_BUCKET_SIZE}))"
    )
    distinct_positions = positions.select(col("position").cast("long")).distinct()
    requests = (
        distinct_positions.withColumn(
            "bucket", expr(f"position div {_LOOKUP_BUCKET_SIZE}")
        )
        .join(_read_index(spark, folder).withColumn("bucket", buckets), "bucket")
        .filter("position BETWEEN start AND start + tokens - 1")
        .groupBy("file", "start", expr(f"position div {_LOOKUPS_PER_TASK}"))
        .agg(collect_list("position").alias("positions"))
    )
    requests_with_content = requests.join(_read_segments(spark, folder), "file").select(
        "content", "start", "positions"
    )
    return requests_with_content.mapInArrow(
        _lookup_token_batches, "position bigint, token bigint"
    )
