"""Document fingerprints based on spot signatures, for near-duplicate detection.

Stop words such as "the" occur throughout body text but rarely in menus or ads. A spot signature
combines one such anchor word with the next few content words, so a document's signature set
captures its main content and ignores boilerplate (Theobald, Siddharth and Paepcke, "SpotSigs:
robust and efficient near duplicate detection in large web collections", 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.batches import map_texts, rebatch_by_size, rebatch_by_group
from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.sets import (
    LINKS_SCHEMA,
    set_digests,
    spanning_links,
    tile_pairs,
)
from basketlens.llm.kernels.spots import (
    length_partitions,
    pruned_jaccard,
    spot_signatures,
    word_hashes,
)
from basketlens.llm.linking import (
    TILE_SIDE,
    by_tile,
    deduplicate_tiles,
    label_components,
    select_representatives,
    find_shared_buckets,
)
from basketlens.operators.joins import prepare_for_skewed_join
from basketlens.sources.scratch import materialize, releasing_scratch

# Articles, auxiliaries and the most common linking words in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are be for has have in is it of that the to was
    das dem den der die ein eine ist mit und von zu
    de des du est et la le les un une
    el en es las los que una y
    """.split())


class SpotRule(NamedTuple):
    """Configuration for extracting spot signatures.

    A signature is one of the ``anchors`` plus the next ``chain_length`` content words.
    ``distance`` is the stride: a value of 2 takes every second content word.
    """

    anchors: Sequence[str] = ANCHORS
    chain_length: int = 2
    distance: int = 1

    def signatures(self, texts: pa.Array) -> Ragged:
        anchor_hashes = word_hashes(pa.array(self.anchors, pa.string())).values
        return spot_signatures(
            word_hashes(texts), anchor_hashes, self.chain_length, self.distance
        )


def fingerprint(text: str | Column, rule: SpotRule = SpotRule()) -> Column:
    """Return the full text's sorted, distinct 8-byte signatures as one binary value.

    Case and punctuation are ignored. A fingerprint depends only on its text, regardless of length,
    so identical texts have identical fingerprints across tables. Null or blank text gives an empty
    fingerprint. If much of a text has no anchors, its other words are used as fallback anchors.
    """
    return map_texts(lambda texts: rule.signatures(texts).to_binary(), text, "binary")


def fingerprint_similarity(
    left: str | Column, right: str | Column, threshold: float = 0.01
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    A higher threshold prunes more pairs by length alone. Nulls are treated as empty fingerprints,
    and two empty fingerprints are considered identical.
    """
    _validate_threshold(threshold)

    def compare(left_values, right_values):
        similarities = []
        for pairs in rebatch_by_size(
            [pa.record_batch({"left": left_values, "right": right_values})], "left"
        ):
            sets = _signature_sets(pa.concat_arrays(pairs.columns))
            indices = np.arange(len(pairs))
            similarities.append(
                pruned_jaccard(sets, indices, indices + len(pairs), threshold)
            )
        return pa.array(np.concatenate(similarities))

    return F.arrow_udf(compare, "double")(left, right)


@releasing_scratch
def group_by_fingerprint(
    docs: DataFrame,
    threshold: float = 0.8,
    rule: SpotRule = SpotRule(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by fingerprint similarity.

    Documents are linked when their Jaccard similarity is at least ``threshold``, with no false
    negatives. Candidate pairs are in the same or adjacent length partitions and share one of their
    rarest signatures. ``tile_side`` affects only performance.

    Returns one row per input row: ``doc_id``, ``n_signatures``, ``component_id`` (the minimum id in
    the component) and ``kept`` (whether the row has that id). Null and blank texts are never
    linked. Rows with the same id are treated as one document. A row with a null id has a null
    component and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    _validate_threshold(threshold)

    def compute_signatures(batches):
        for batch in rebatch_by_size(batches, "text"):
            sets = rule.signatures(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes,
                    "partition": length_partitions(sets.sizes, threshold),
                    "digest": set_digests(sets),
                    "signatures": Ragged(
                        sets.values.view(np.int64), sets.offsets
                    ).to_lists(),
                }
            )

    def link_similar_pairs(batches):
        for batch in rebatch_by_group(batches, "tile", "signatures"):
            values, offsets = Ragged.of_lists(batch["signatures"])
            sets = Ragged(values.view(np.uint64), offsets)
            doc_ids = batch["doc_id"].to_numpy()
            for left, right in tile_pairs(batch):
                is_match = pruned_jaccard(sets, left, right, threshold) > 0
                yield spanning_links(doc_ids[left[is_match]], doc_ids[right[is_match]])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = (
        "doc_id long, size long, partition long, digest binary, signatures array<long>"
    )
    sets = materialize(texts.mapInArrow(compute_signatures, schema))
    representatives = select_representatives(sets).withColumn(
        "set_id", F.monotonically_increasing_id()
    )
    distinct_sets = materialize(representatives)
    bucket_members = materialize(
        find_shared_buckets(materialize(_postings(distinct_sets, threshold)))
    )
    candidates = distinct_sets.join(
        bucket_members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    payloads = materialize(candidates.select("doc_id", "signatures"))

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        return by_tile(deduplicate_tiles(tiles), payloads).mapInArrow(
            link_similar_pairs, LINKS_SCHEMA
        )

    labelled = label_components(
        sets, distinct_sets, bucket_members, verify_candidates, tile_side
    )
    return materialize(labelled.withColumnRenamed("size", "n_signatures"))


def _postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each document by its rarest signatures, in its own length partition and the next.

    Uses prefix filtering: under any common ordering, two sets that meet the threshold share one of
    the first ``(1 - threshold) * size + 1`` signatures of each. Signatures unique to one document
    sort first and need no posting. Only ``set_id`` is shuffled with each signature.
    """
    entries = sets.select("set_id", F.explode("signatures").alias("signature"))
    frequencies = entries.groupBy("signature").count().where("count > 1")
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), "signature"
    )
    return (
        entries.join(prepare_for_skewed_join(frequencies, "signature"), "signature")
        .withColumn("place", F.row_number().over(frequency_window))
        .join(sets.select("set_id", "doc_id", "size", "partition"), "set_id")
        .where(F.col("place") >= threshold * F.col("size") - 1e-6)
        .withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") + 1))
        )
        .select(F.xxhash64("signature", "partition").alias("bucket"), "doc_id")
    )


def _signature_sets(fingerprints: pa.Array) -> Ragged:
    data, offsets = Ragged.of_bytes(fingerprints)
    return Ragged(data.view(np.uint64), offsets // 8)


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("A threshold of likeness must be above 0 and at most 1")
