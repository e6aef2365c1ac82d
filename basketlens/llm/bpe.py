"""Byte-pair encoding (BPE) over a corpus's distinct words, and decoding by broadcast join.

A corpus has far fewer distinct words than total words, and a tokenizer that drops whitespace
encodes a word the same way in any context. BPE merges therefore run once per distinct word:

1. Spark splits the texts into words. Each block of documents is dictionary-encoded: it stores its
   distinct words and a dictionary index for every position.
2. The blocks' words are shuffled into hash buckets. Each bucket encodes its distinct words once and
   returns the token ids to the requesting blocks. Even the most frequent word is shuffled only once
   per block.
3. Each block joins the token ids back to its word positions.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from basketlens.functions.columns import quoted
from basketlens.llm.batches import rebatch_by_size
from basketlens.llm.blocks import (
    LARGE_ROW_WRITE_OPTIONS,
    bucket_count,
    assign_buckets,
    assign_block_ids,
    run_offsets,
    total,
)
from basketlens.llm.kernels.arrays import (
    Ragged,
    argsort_by_frequency,
    sizes_to_offsets,
    pack_numbers,
    pack_symbols,
    gather_slices,
    unpack_numbers,
    unpack_symbols,
)
from basketlens.llm.kernels.words import WHITE_SPACE, span_hashes, split_words
from basketlens.session import default_setting
from basketlens.sizing import get_shuffle_partitions
from basketlens.sources.scratch import (
    materialize,
    materialize_partitions,
    drop_scratch_tables,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Blocks are read, stored and encoded in chunks, so only their distinct words are fully in memory.
_PORTIONS_PER_BLOCK = 32
_ASKED_BYTES = 2 << 20
_WORDS_PER_CALL = 1 << 12
# Per-row overhead far exceeds the cost of a lookup, so each row in the decode join has several ids.
_IDS_PER_ROW = 8

# Rows in the "words" partition populate n_distinct and words. In the "positions" partition, one row
# per block populates counts, and the rest populate doc_ids, sizes and ranks.
_BLOCKS = pa.schema(
    {
        "block": pa.int64(),
        "part": pa.string(),
        "n_distinct": pa.int64(),
        "words": pa.binary(),
        "counts": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
        "ranks": pa.binary(),
    }
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` file as JSON, defaulting to the word-level one in ``$TOKENIZER_DIR``.

    Padding and truncation are disabled. Raises ``ValueError`` if the tokenizer's ids or decoding
    depend on the whitespace between words.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    sample = "one two\n three"
    by_word = tokenizer.encode(
        sample.split(), is_pretokenized=True, add_special_tokens=False
    )
    if (
        tokenizer.decoder
        or by_word.ids != tokenizer.encode(sample, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} does not encode words independently of the space between them"
        )
    return tokenizer.to_str()


def encode(docs: DataFrame, tokenizer: str, block_words: int = 4 << 20) -> DataFrame:
    """Encode each text with the JSON ``tokenizer``, without truncating or adding special tokens.

    Returns one row per input row: ``doc_id``, ``ids`` and ``packed_ids`` (the same ids as
    little-endian unsigned 32-bit integers, the format that training code reads).

    Null, empty and blank texts produce no tokens. Null document ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result. ``block_words``
    bounds task memory, except that a text is never split across blocks.
    """
    raw_words = F.split(
        F.make_valid_utf8(F.coalesce("text", F.lit(""))), f"[{WHITE_SPACE}]+"
    )
    doc_words = docs.select(
        F.col("doc_id").cast("long"), F.array_remove(raw_words, "").alias("words")
    )

    def pack(batches):
        chunks = rebatch_by_size(
            batches, "words", 8 * block_words // _PORTIONS_PER_BLOCK
        )
        for block_id, first_chunk in assign_block_ids(chunks):
            for row in _pack_block(
                chain([first_chunk], islice(chunks, _PORTIONS_PER_BLOCK - 1))
            ):
                yield pa.RecordBatch.from_pylist([{"block": block_id, **row}], _BLOCKS)
            pa.default_memory_pool().release_unused()

    blocks = doc_words.mapInArrow(pack, from_arrow_schema(_BLOCKS))
    with default_setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    ):
        words, positions = materialize_partitions(
            blocks, "part", ["words", "positions"], LARGE_ROW_WRITE_OPTIONS
        )
    word_token_ids = _encode_distinct_words(words, tokenizer)
    drop_scratch_tables(words)
    return (
        positions.unionByName(word_token_ids, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(
            _ids_by_position, "doc_id long, ids array<int>, packed_ids binary"
        )
    )


def _pack_block(chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the distinct words in hash order, their counts, and each position's frequency rank.

    Ranks compress much better than hash-order indices, which can be recovered from the counts.
    """
    docs, encoded = [], []
    for chunk in chunks:
        sizes = pc.list_value_length(chunk["words"])
        docs.append(
            {"doc_ids": chunk["doc_id"].to_pylist(), "sizes": sizes.to_pylist()}
        )
        encoded.append(chunk["words"].flatten().dictionary_encode())
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    words = encoded[0].dictionary
    hash_order = np.argsort(_hash_words(words))
    counts = sum(np.bincount(chunk.indices, minlength=len(words)) for chunk in encoded)[
        hash_order
    ]
    ranks = np.empty(len(words), np.uint32)
    ranks[hash_order[argsort_by_frequency(counts)]] = np.arange(len(words))

    (joined_words,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.take(hash_order)), " "
    )
    compressed = zstandard.compress(joined_words.as_buffer())
    yield {"part": "words", "n_distinct": len(words), "words": compressed}
    yield {"part": "positions", "counts": pack_numbers(counts)}
    for row, chunk in zip(docs, encoded):
        yield {
            "part": "positions",
            **row,
            "ranks": pack_numbers(ranks[chunk.indices.to_numpy()]),
        }


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = np.empty(len(words), np.uint64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk_slice = slice(start, start + _WORDS_PER_CALL)
        data, offsets = Ragged.of_bytes(words[chunk_slice])
        hashes[chunk_slice] = span_hashes(data, offsets[:-1], offsets[1:])
    return hashes


def _encode_distinct_words(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """Encode the distinct words and return their packed token ids per block and bucket.

    Each id is incremented by 1 so that 0 can mark the end of a word.
    """
    num_buckets = bucket_count(blocks, 4 * total(blocks, "n_distinct"))
    broadcast_tokenizer = blocks.sparkSession.sparkContext.broadcast(tokenizer)

    def build_requests(batches):
        for batch in batches:
            for block_id, compressed in zip(batch["block"], batch["words"]):
                data = np.frombuffer(
                    zstandard.decompress(compressed.as_buffer()), np.uint8
                )
                starts = split_words(Ragged(data, np.array([0, len(data)]))).starts
                delimited_words = Ragged(data, np.append(starts, len(data)))
                bucket_ids = assign_buckets(
                    _hash_words(_trim_trailing_spaces(delimited_words.to_binary())),
                    num_buckets,
                )
                bounds = run_offsets(bucket_ids)
                payloads = Ragged(data, delimited_words.offsets[bounds]).to_binary()
                columns = [
                    bucket_ids[bounds[:-1]],
                    pa.repeat(block_id, len(payloads)),
                    payloads,
                ]
                yield pa.record_batch(columns, ["bucket", "block", "words"])

    def encode_requests(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(bucket, Tokenizer.from_str(broadcast_tokenizer.value))

    return materialize(
        blocks.select("block", "words")
        .mapInArrow(build_requests, "bucket long, block long, words binary")
        .repartition(get_shuffle_partitions(blocks.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(encode_requests, "bucket long, block long, ids binary"),
        LARGE_ROW_WRITE_OPTIONS,
    )


def _trim_trailing_spaces(texts: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(texts.view(pa.string()), " ")


def _encode_bucket(
    bucket: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's requests as they arrive, caching the token ids of each distinct word."""
    cached_words = pa.array([], pa.string())
    cached_ids = Ragged(np.empty(0, np.uint32), np.zeros(1, np.int64))
    for batch in rebatch_by_size(bucket, "words", _ASKED_BYTES):
        requested_words = pc.split_pattern(_trim_trailing_spaces(batch["words"]), " ")
        dict_encoded = pa.concat_arrays(
            [cached_words, requested_words.flatten()]
        ).dictionary_encode()
        if len(new_words := dict_encoded.dictionary[len(cached_words) :]):
            ids = _encode_words(new_words, tokenizer)
            values = np.append(
                cached_ids.values, np.insert(ids.values + 1, ids.offsets[1:], 0)
            )
            cached_ids = Ragged(
                values, sizes_to_offsets(np.append(cached_ids.sizes, ids.sizes + 1))
            )
        token_ids = cached_ids.take(
            dict_encoded.indices[len(cached_words) :].to_numpy()
        )
        cached_words = dict_encoded.dictionary
        payloads = np.split(
            token_ids.values,
            token_ids.offsets[requested_words.offsets.to_numpy()[1:-1]],
        )
        packed = pa.array(map(pack_symbols, payloads), pa.binary())
        yield batch.select(["bucket", "block"]).append_column("ids", packed)


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> Ragged:
    ids, sizes = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL].to_pylist()
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
        )
    return Ragged(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))


def _ids_by_position(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(block)).sort_by("bucket")
    ids_by_bucket = [
        unpack_symbols(payload.as_buffer()) for payload in table["ids"].drop_null()
    ]
    id_stream = np.concatenate([np.zeros(1, np.uint32), *ids_by_bucket])
    (counts,) = table["counts"].drop_null()
    order = argsort_by_frequency(unpack_numbers(counts.as_buffer()))
    delimiters = np.flatnonzero(id_stream == 0)
    starts = delimiters[order] + 1
    ends = delimiters[order + 1]
    for doc_ids, sizes, packed_ranks in zip(
        table["doc_ids"], table["sizes"], table["ranks"]
    ):
        if packed_ranks.is_valid:
            ranks = unpack_numbers(packed_ranks.as_buffer())
            tokens = gather_slices(id_stream, starts[ranks], ends[ranks])
            offsets = tokens.offsets[sizes_to_offsets(sizes.values.to_numpy())]
            ids = Ragged(tokens.values.astype("<i4") - 1, offsets)
            columns = [doc_ids.values, ids.to_lists(), ids.to_binary()]
            yield pa.record_batch(columns, ["doc_id", "ids", "packed_ids"])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the token strings joined by single spaces.

    Special tokens are kept and unknown ids are skipped. Null and empty arrays decode to an empty
    string. Other columns and duplicate rows are preserved; an existing ``decoded`` is overwritten.

    The lookup table is only as large as the vocabulary and is broadcast. The join therefore keeps
    each row's tokens contiguous and in order, so they can be reassembled without a shuffle.
    """
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab()
    vocab_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    vocab_df = materialize(encoded.sparkSession.createDataFrame(vocab_table))
    passthrough = encoded.drop("ids", "decoded")
    row = F.struct(*map(quoted, passthrough.columns), F.lit("").alias("decoded"))
    starts = f"sequence(1, greatest(size(ids), 1), {_IDS_PER_ROW})"
    id_chunks = F.expr(
        f"transform({starts}, start -> slice(ids, start, {_IDS_PER_ROW}))"
    )
    joined = (
        encoded.select(row.alias("row"), "ids")
        .select("row", F.posexplode(id_chunks).alias("position", "run"))
        .selectExpr("if(position = 0, row, NULL) AS opens", "run")
    )
    names = [f"piece_{index}" for index in range(_IDS_PER_ROW)]
    for index, name in enumerate(names):
        lookup = F.broadcast(vocab_df.withColumnRenamed("piece", name))
        joined = joined.withColumn("id", F.get("run", index)).join(lookup, "id", "left")
    joined = joined.selectExpr(
        "opens", f"nullif(concat_ws(' ', {', '.join(names)}), '') AS piece"
    )
    schema = StructType(
        [*passthrough.schema, StructField("decoded", StringType())]
    ).toNullable()
    return joined.mapInArrow(_join_pieces, schema)


def _join_pieces(batches):
    buffered = []
    for batch in batches:
        row_starts = pc.indices_nonzero(batch["opens"].is_valid())
        if len(row_starts):
            last_start = row_starts[-1].as_py()
            yield _decode_rows(pa.concat_batches([*buffered, batch[:last_start]]))
            buffered, batch = [], batch[last_start:]
        buffered.append(batch)
    if buffered:
        yield _decode_rows(pa.concat_batches(buffered))


def _decode_rows(tokens: pa.RecordBatch) -> pa.RecordBatch:
    row_starts = (
        pc.indices_nonzero(tokens["opens"].is_valid()).to_numpy().astype(np.int64)
    )
    non_null_offsets = sizes_to_offsets(
        tokens["piece"].is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = pa.array(non_null_offsets[np.append(row_starts, len(tokens))], pa.int32())
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens["piece"].drop_null()), " "
    )
    rows = pa.RecordBatch.from_struct_array(tokens["opens"].take(row_starts))
    return rows.set_column(rows.num_columns - 1, "decoded", decoded)
