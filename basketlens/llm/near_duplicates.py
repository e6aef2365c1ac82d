"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Each text is summarized as a 512-byte HyperMinHash sketch. LSH banding on the registers generates
candidate pairs, the estimated similarity filters out clear mismatches, and the rest are verified
against their full shingle sets. :mod:`basketlens.llm.linking` selects the pairs to compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import rebatch_by_size, rebatch_by_group
from basketlens.llm.kernels.arrays import (
    Ragged,
    window_coverage_mask,
    sizes_to_offsets,
    concat_ranges,
)
from basketlens.llm.kernels.hyperminhash import (
    BUCKETS,
    band_keys,
    band_width,
    may_reach_threshold,
    sketch,
)
from basketlens.llm.kernels.sets import (
    LINKS_SCHEMA,
    to_sorted_sets,
    intersection_sizes,
    ratio_meets_threshold,
    set_digests,
    spanning_links,
    tile_pairs,
)
from basketlens.llm.kernels.words import lower_ascii, split_words, window_hashes
from basketlens.llm.linking import (
    TILE_SIDE,
    by_tile,
    label_components,
    select_representatives,
    find_shared_buckets,
)
from basketlens.sources.scratch import materialize, releasing_scratch

_SKETCHES_SCHEMA = "doc_id long, size long, digest binary, registers binary"


@releasing_scratch
def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find connected components of documents linked by a similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each is represented by the 64-bit
    hashes of its distinct shingles of ``shingle_words`` words; a shorter text is a single shingle.
    Every link is verified against the full sets. The false negative rate is below 1e-5 exactly at
    the threshold, and far lower for more similar pairs. ``tile_side`` only affects performance.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the component) and ``kept`` (whether the document has that id).

    A null or blank text has no shingles and no links. Rows that share an id are treated as one
    document, linked through any of their texts. A row with a null id has no links and a null
    component, and is kept. Other columns are ignored, texts may have any length, and empty input
    gives empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be in (0, 1]"
        )
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sketches = materialize(_build_sketches(docs, shingle_words))
    distinct_sketches = materialize(select_representatives(sketches))
    bucket_members = materialize(
        find_shared_buckets(_lsh_bands(distinct_sketches, band_width(threshold)))
    )
    texts = materialize(
        docs.join(bucket_members.select("doc_id"), "doc_id", "left_semi")
    ).distinct()

    def find_links(tiles: DataFrame) -> DataFrame:
        candidates = _find_candidate_pairs(
            by_tile(tiles, distinct_sketches.drop("digest")), threshold
        )
        return _verify_pairs(by_tile(candidates, texts), shingle_words, threshold)

    labelled = label_components(
        sketches, distinct_sketches, bucket_members, find_links, tile_side
    )
    return materialize(labelled.withColumnRenamed("size", "n_shingles"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`find_near_duplicates` component.

    All columns are preserved, and rows are deduplicated on id and text. Documents with no words or
    a null id are not linked to any others and are retained.
    """
    components = find_near_duplicates(docs, shingle_words, threshold)
    ids = (
        components.where("kept")
        .groupBy("doc_id")
        .agg((F.count("*") > 1).alias("is_shared"))
    )
    ids = materialize(ids)

    def filter_by_ids(doc_ids: DataFrame) -> DataFrame:
        return docs.join(
            doc_ids, docs["doc_id"].eqNullSafe(doc_ids["doc_id"]), "left_semi"
        )

    unique_ids = ids.where("NOT is_shared")
    duplicate_ids = ids.where("is_shared")
    if duplicate_ids.isEmpty():
        return filter_by_ids(unique_ids)
    return filter_by_ids(unique_ids).union(
        filter_by_ids(duplicate_ids).dropDuplicates(["doc_id", "text"])
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(lower_ascii(Ragged.of_bytes(texts))).hashes()
    # Pad short, non-empty texts so that they produce one shingle.
    padding = np.where(words.sizes > 0, np.maximum(shingle_words - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    sizes = words.sizes + padding
    n_shingles = np.maximum(sizes - shingle_words + 1, 0)
    hashes = window_hashes(padded, shingle_words)[
        concat_ranges(sizes_to_offsets(sizes)[:-1], n_shingles)
    ]
    return to_sorted_sets(Ragged(hashes, sizes_to_offsets(n_shingles)))


def _build_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches):
        for batch in rebatch_by_size(batches, "text"):
            sets = shingle_sets(batch["text"], shingle_words)
            registers = Ragged(
                sketch(sets).ravel(), BUCKETS * np.arange(len(batch) + 1)
            )
            columns = [
                batch["doc_id"],
                sets.sizes,
                set_digests(sets),
                registers.to_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "registers"])

    return docs.mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def _registers(batch: pa.RecordBatch) -> np.ndarray:
    return (
        Ragged.of_bytes(batch["registers"]).values.view(np.uint16).reshape(-1, BUCKETS)
    )


def _lsh_bands(sketches: DataFrame, width: int) -> DataFrame:
    def explode_bands(batches):
        for batch in rebatch_by_size(batches, "registers"):
            keys = band_keys(_registers(batch), width)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"bucket": keys.ravel(), "doc_id": doc_ids})

    return sketches.select("doc_id", "registers").mapInArrow(
        explode_bands, "bucket long, doc_id long"
    )


def _find_candidate_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each tile's candidate documents; left rows list their right ids in ``partners``."""
    width = band_width(threshold)

    def filter_pairs(batches):
        for batch in rebatch_by_group(batches, "tile", "registers"):
            registers = _registers(batch)
            sizes = batch["size"].to_numpy()
            keys = band_keys(registers, width)
            band_indices = batch["bucket"].fill_null(0).to_numpy() & 0xFF
            pairs = []
            for left, right in tile_pairs(batch):
                # If a pair collides in several bands, process it only in the first.
                is_first_band = (keys[left] == keys[right]).argmax(
                    axis=1
                ) >= band_indices[left]
                min_sizes, max_sizes = np.sort([sizes[left], sizes[right]], axis=0)
                is_candidate = is_first_band & ratio_meets_threshold(
                    min_sizes, max_sizes, threshold
                )
                left = left[is_candidate]
                right = right[is_candidate]
                pair_sketches = (
                    registers[left],
                    registers[right],
                    sizes[left],
                    sizes[right],
                )
                pairs.append(
                    np.array([left, right])[
                        :, may_reach_threshold(*pair_sketches, threshold)
                    ]
                )
            left, right = np.hstack(pairs)
            offsets = np.searchsorted(left, np.arange(len(batch) + 1))
            partners = Ragged(batch["doc_id"].to_numpy()[right], offsets).to_lists()
            with_partners = batch.select(["tile", "doc_id"]).append_column(
                "partners", partners
            )
            yield with_partners.filter(
                window_coverage_mask(len(batch), np.append(left, right), 1)
            )

    return tiles.mapInArrow(
        filter_pairs, "tile long, doc_id long, partners array<long>"
    )


def _verify_pairs(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    def verify_batches(batches):
        for batch in rebatch_by_group(batches, "tile", "text"):
            sets = shingle_sets(batch["text"], shingle_words)
            doc_ids = batch["doc_id"].to_numpy()
            left, right = _candidate_row_pairs(batch, sets)
            overlap = intersection_sizes(sets, left, right)
            is_match = ratio_meets_threshold(
                overlap, sets.sizes[left] + sets.sizes[right] - overlap, threshold
            )
            yield spanning_links(doc_ids[left[is_match]], doc_ids[right[is_match]])

    return tiles.mapInArrow(verify_batches, LINKS_SCHEMA)


def _candidate_row_pairs(
    batch: pa.RecordBatch, sets: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices pairing each row with one row per distinct shingle set of each partner."""
    partners = Ragged.of_lists(batch["partners"])
    dedup_keys = np.column_stack(
        [batch["doc_id"].to_numpy(), sets.sums().view(np.int64)]
    )
    dedup_keys, first_rows = np.unique(dedup_keys, axis=0, return_index=True)
    starts = np.searchsorted(dedup_keys[:, 0], partners.values)
    set_counts = np.searchsorted(dedup_keys[:, 0], partners.values, "right") - starts
    return (
        np.repeat(partners.owners(), set_counts),
        first_rows[concat_ranges(starts, set_counts)],
    )
