"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed is a hash of the words selected by a fixed mask, whose gaps let it match across a substitution
(Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined with benchmark seeds, and each hit is
verified by comparing the surrounding words. A size-bounded Bloom filter discards nearly all seeds before
the join, so only candidate regions are stored or shuffled.

Words are lowercased runs of letters and digits, so matching ignores case, whitespace and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.graph.links import hubs
from riskmill.llm.batches import (
    HashedWords,
    combine,
    to_list_array,
    mix64,
    split_batches,
)
from riskmill.llm.documents import document_key, exclude_documents
from riskmill.operators.skew import skew_join
from riskmill.sinks.scratch import ScratchSpace

# Each mask selects six words, marked by 1s. For any three substitutions in 13 words, some mask avoids all three.
MASKS = ("111111", "11110011", "101010111", "1101001011", "110010001011")

_WORD_BYTES = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
)
# Longer runs of hits are split into regions that overlap by one window.
_REGION_WORDS = 512

_FILTER_BITS_PER_SEED = 128
_FILTER_PROBES = 4
# 32 MB. A benchmark that saturates the filter only lets more false positives through to the join.
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``min_matches`` words match within ``window`` aligned positions.

    Shorter items must match on every word, and items too short for any mask are ignored. With the defaults,
    every such overlap contains a seed. Other settings may cause false negatives, but never false positives.
    """

    masks: tuple[str, ...] = MASKS
    window: int = 13
    min_matches: int = 10

    def seeds(self, words: HashedWords) -> Iterator[tuple[np.ndarray, int]]:
        """For each mask, yield the seeds at all positions and the offset of the mask's last word."""
        for mask_idx, mask in enumerate(self.masks):
            offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
            yield mix64(combine(words.hashes, offsets) + np.uint64(mask_idx)).view(
                np.int64
            ), offsets[-1]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find the passages that documents share with the benchmark's (``item_id``, ``text``) rows.

    Each row has ``doc_id``, ``item_id``, ``start`` and ``end`` code point offsets into the document, and a
    ``matched_words`` count. Passages of many hundreds of words are split into overlapping parts.
    The result is deduplicated.
    """
    return _compute_overlaps(documents, benchmark, rule).drop("key").distinct()


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest overlap's ``matched_words`` per document.

    Null and empty texts on either side never match, so an empty benchmark flags no documents.
    Duplicate rows get the same result, and a null ID is treated like any other ID.
    """
    overlap_stats = (
        _compute_overlaps(documents, benchmark, rule)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    return skew_join(
        documents.select("doc_id", document_key()), overlap_stats, ["key"], "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(matched_words, 0) AS matched_words",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(documents, _compute_overlaps(documents, benchmark, rule))


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    scratch = ScratchSpace(documents.sparkSession, "decontamination")
    seed_count = F.coalesce(F.sum(F.size("seeds")), F.lit(0))
    indexed_items = _index_benchmark_items(benchmark, rule).withColumns(
        {"item": F.monotonically_increasing_id(), "size": F.size("words")}
    )
    items = scratch.save(indexed_items, seeds=seed_count)
    exploded_seeds = F.inline(F.arrays_zip("seeds", "places"))
    item_seeds = items.rows.select("item", "size", exploded_seeds.alias("seed", "own"))
    bloom = _build_bloom_filter(item_seeds, items.totals["seeds"])

    candidates = _find_candidate_regions(documents, rule, bloom).withColumn(
        "region", F.monotonically_increasing_id()
    )
    regions = scratch.save(candidates, seeds=seed_count)
    region_seeds = regions.rows.select("region", exploded_seeds.alias("seed", "place"))
    hits = skew_join(
        region_seeds,
        item_seeds,
        ["seed"],
        busy=hubs(region_seeds, "seed", regions.totals["seeds"]),
    )
    alignments = scratch.save(
        hits.selectExpr(
            "region", "item", "size", "int(place - own) AS shift"
        ).distinct()
    )

    passthrough_cols = "doc_id", "key", "item", "size", "shift"
    slice_exprs = [
        f"slice({name}, greatest(shift, 0) + 1, size) AS {name}"
        for name in ("found", "starts", "ends")
    ]
    aligned = alignments.rows.join(regions.rows, "region").selectExpr(
        *passthrough_cols, *slice_exprs
    )
    hot_items = hubs(alignments.rows, "item", alignments.count)
    joined = skew_join(
        aligned, items.rows.select("item", "item_id", "words"), ["item"], busy=hot_items
    )
    item_words = F.expr("slice(words, greatest(-shift, 0) + 1, size(found)) AS wanted")
    return _verify(
        joined.select(
            "doc_id", "key", "item_id", "size", "found", "starts", "ends", item_words
        ),
        rule,
    )


def _index_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compute each item's hashed ``words``, its ``seeds`` and their word positions (``places``)."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = HashedWords.of(_normalise_texts(batch["text"]), _WORD_BYTES)
            seeds, positions = _extract_seeds(words, rule)
            row_idx = words.text_of(positions)
            list_offsets = np.searchsorted(positions, words.bounds)
            columns = {
                "words": pa.ListArray.from_arrays(
                    words.bounds, words.hashes.view(np.int64)
                ),
                "seeds": pa.ListArray.from_arrays(list_offsets, seeds),
                "places": pa.ListArray.from_arrays(
                    list_offsets, positions - words.bounds[row_idx]
                ),
            }
            yield pa.record_batch({"item_id": batch["item_id"], **columns})

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    return items.mapInArrow(
        index_batches,
        "item_id long, words array<long>, seeds array<long>, places array<long>",
    )


def _find_candidate_regions(
    documents: DataFrame, rule: OverlapRule, bloom: np.ndarray
) -> DataFrame:
    """Find the regions around seeds that pass the Bloom filter.

    Each region has its word hashes (``found``) and their code point offsets (``starts``, ``ends``).
    """
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(bloom)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = HashedWords.of(_normalise_texts(batch["text"]), _WORD_BYTES)
            seeds, positions = _extract_seeds(words, rule, bloom_broadcast.value)
            if not len(positions):
                continue
            first_seed_idx = _find_region_starts(
                positions, words.text_of(positions), 2 * rule.window
            )
            row_idx = words.text_of(positions[first_seed_idx])
            region_positions = np.split(positions, first_seed_idx[1:])
            region_starts = np.maximum(
                positions[first_seed_idx] - rule.window, words.bounds[row_idx]
            )
            region_ends = np.minimum(
                [pos[-1] + rule.window for pos in region_positions],
                words.bounds[row_idx + 1],
            )
            regions = list(map(slice, region_starts, region_ends))
            columns = {
                "found": to_list_array(
                    [words.hashes[region].view(np.int64) for region in regions]
                ),
                "starts": _to_code_point_offsets(
                    words, [words.starts[region] for region in regions], row_idx
                ),
                "ends": _to_code_point_offsets(
                    words, [words.ends[region] for region in regions], row_idx
                ),
                "seeds": to_list_array(np.split(seeds, first_seed_idx[1:])),
                "places": to_list_array(
                    [pos - start for pos, start in zip(region_positions, region_starts)]
                ),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "key": batch["key"].take(row_idx),
                    **columns,
                }
            )

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("found", "starts", "ends", "seeds", "places")
    )
    texts = documents.select(F.col("doc_id").cast("long"), document_key(), "text")
    return texts.mapInArrow(scan_batches, f"doc_id long, key string, {array_fields}")


def _verify(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare document words (``found``) to item words (``wanted``); emit a row per chain of matching windows."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = []
            for row, arrays in enumerate(
                zip(*batch.select(["found", "wanted", "starts", "ends"]).columns)
            ):
                doc_words, item_words, starts, ends = (
                    array.values.to_numpy() for array in arrays
                )
                min_matches = min(rule.min_matches, batch["size"][row].as_py())
                for chain in _chain_matches(
                    np.flatnonzero(doc_words[: len(item_words)] == item_words),
                    min_matches,
                    rule.window,
                ):
                    passages.append(
                        (row, starts[chain[0]], ends[chain[-1]], len(chain))
                    )
            row_idx, *span_cols = np.array(passages, np.int64).reshape(-1, 4).T
            ids = batch.select(["doc_id", "key", "item_id"]).take(row_idx)
            yield pa.record_batch(
                [*ids.columns, *span_cols],
                [*ids.column_names, "start", "end", "matched_words"],
            )

    schema = "doc_id long, key string, item_id long, start long, end long, matched_words long"
    return alignments.mapInArrow(verify_batches, schema)


def _chain_matches(
    match_positions: np.ndarray, min_matches: int, window: int
) -> list[np.ndarray]:
    """Chain the positions in windows with at least ``min_matches`` matches, splitting where no window links them."""
    window_ends = match_positions[min_matches - 1 :]
    start_idx = np.flatnonzero(
        window_ends - match_positions[: len(window_ends)] < window
    )
    runs = np.split(start_idx, np.flatnonzero(np.diff(start_idx) >= min_matches) + 1)
    return [match_positions[run[0] : run[-1] + min_matches] for run in runs if len(run)]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation with spaces, preserving code point offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )


def _extract_seeds(
    words: HashedWords, rule: OverlapRule, bloom: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return seeds and their positions, sorted by position.

    Seeds that cross a text boundary or fail the optional Bloom filter are dropped.
    """
    per_mask = []
    for seeds, last_offset in rule.seeds(words):
        positions = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(seeds, bloom)
        )
        positions = positions[
            words.text_of(positions) == words.text_of(positions + last_offset)
        ]
        per_mask.append((seeds[positions], positions))
    seeds, positions = map(np.concatenate, zip(*per_mask))
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order]


def _find_region_starts(
    places: np.ndarray, row_idx: np.ndarray, gap: int
) -> np.ndarray:
    """Return the indices in ``places`` that start a region: in a new text, after a gap, or at the size limit."""
    is_run_start = (np.diff(row_idx, prepend=-1) != 0) | (
        np.diff(places, prepend=0) > gap
    )
    chunk_idx = (
        places - np.maximum.accumulate(np.where(is_run_start, places, 0))
    ) // _REGION_WORDS
    return np.flatnonzero(is_run_start | (np.diff(chunk_idx, prepend=0) != 0))


def _to_code_point_offsets(
    words: HashedWords, byte_offsets: list[np.ndarray], row_idx: np.ndarray
) -> pa.ListArray:
    continuations = np.flatnonzero(words.data >> 6 == 2)
    text_starts = words.origins[row_idx] - np.searchsorted(
        continuations, words.origins[row_idx]
    )
    return to_list_array(
        [
            pos - np.searchsorted(continuations, pos) - start
            for pos, start in zip(byte_offsets, text_starts)
        ]
    )


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter with double hashing: probe n sets bit ``low + n * high``, from the seed's two halves."""
    num_bits = min(
        _MAX_FILTER_BITS, 1 << max(count * _FILTER_BITS_PER_SEED, 64).bit_length()
    )
    probes = [
        f"((seed & 4294967295) + {n} * shiftright(seed, 32)) & {num_bits - 1}"
        for n in range(_FILTER_PROBES)
    ]
    set_bits = seeds.selectExpr(f"explode(array({', '.join(probes)})) AS bit")
    bitmask = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS value")
    blocks = set_bits.groupBy(F.expr("bit DIV 64 AS block")).agg(bitmask)
    block_table = blocks.toArrow()
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[block_table["block"].to_numpy()] = block_table["value"].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    def is_set(bit: np.ndarray) -> np.ndarray:
        return (bloom[(bit >> 6) & (len(bloom) - 1)] >> (bit & 63)) & 1 == 1

    positions = np.flatnonzero(is_set(seeds))
    for n in range(1, _FILTER_PROBES):
        positions = positions[is_set(seeds[positions] + n * (seeds[positions] >> 32))]
    return positions
