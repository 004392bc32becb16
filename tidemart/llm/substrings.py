"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size anchor blocks.

1. Split each document into anchors, which are non-overlapping blocks of half a window. Any duplicated window
   covers at least one anchor of the earlier document.
2. Probe the anchors with the hash of every rolling block of every document. Most text has no hit and is skipped.
3. Shuffle both sides of a hit to the same bucket with their surrounding words, and extend the later one left and
   right while full windows match exactly. Hashes only select candidates, so a collision never removes a word.
4. Merge the overlapping extended hits of a longer passage into one maximal duplicate span.

Records are shuffled in packets, one per document chunk and bucket. A block shared by very many documents is a hot
key: each chunk reports it once, and the windows around it are bucketed by their own hash to avoid skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from tidemart.llm.batches import (
    Batches,
    Columns,
    binary_array,
    iter_chunks,
    sort_partitions_by_id,
    list_array,
    map_batches,
    map_groups,
    offsets,
    get_shuffle_partitions,
    select_text_bytes,
)

# Input text size per probe bucket. Hits include their text, so they are spread over several times as many buckets.
TEXT_BYTES_PER_BUCKET = 16 << 20
MIN_BUCKETS = 64
HIT_BUCKETS_PER_BUCKET = 4
HIT_BATCH_SIZE = 128_000
# A block is a hot key if its count exceeds the threshold for a single chunk or for the whole corpus.
CHUNK_HOT_KEY_THRESHOLD = 16
CORPUS_HOT_KEY_THRESHOLD = 4096

# Hash packet roles: rolling blocks, anchors, hot key markers, or individual occurrences of a hot key.
_PROBES, _ANCHORS, _CROWDS, _MEMBERS = _ROLES = range(4)
# A range of word positions. The text hash distinguishes rows that share an id.
_SPAN_DTYPE = np.dtype([("text_hash", "<u8"), ("start", "<i4"), ("stop", "<i4")])
_HIT_DTYPE = np.dtype([("route", "<u4"), ("doc_id", "<i8"), ("span", _SPAN_DTYPE)])

_HASH_PACKET_SCHEMA = "bucket int, role byte, keys array<int>, doc_ids array<long>"
_HIT_PACKET_SCHEMA = "bucket int, hits binary, texts binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, stop: long>>, text binary"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    hot_key_threshold: int = CORPUS_HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every run of `window_words` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Each row of `docs` yields `doc_id`,
    `n_words`, `n_removed`, the removed `spans` (zero-based word positions, `stop` exclusive) and `text`, the
    remaining words joined by spaces. A null text has no words, and nothing is removed from a text shorter than the
    window. Long texts are never truncated. Duplicates within one text, or between rows with the same id, are ignored.
    `hot_key_threshold` affects only how the work is distributed, not the result.
    """
    texts = select_text_bytes(docs)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    matcher = _RepeatMatcher(
        window_words,
        hot_key_threshold,
        max(
            MIN_BUCKETS,
            get_shuffle_partitions(docs),
            total_bytes // TEXT_BYTES_PER_BUCKET,
        ),
    )
    hits = _map_buckets_to_documents(
        map_batches(
            sort_partitions_by_id(texts), matcher.send_hashes, _HASH_PACKET_SCHEMA
        ),
        matcher.probe,
    )
    # Both joins reuse the same shuffle of the texts.
    compressed_texts = map_batches(
        texts, _compress_texts, "doc_id long, text binary"
    ).filter("doc_id IS NOT NULL")
    hit_texts = sort_partitions_by_id(compressed_texts.join(hits, "doc_id"))
    duplicate_spans = _map_buckets_to_documents(
        map_batches(hit_texts, matcher.send_hits, _HIT_PACKET_SCHEMA), matcher.extend
    )
    deduplicated = map_batches(
        compressed_texts.join(duplicate_spans, "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _map_buckets_to_documents(
    packets: DataFrame,
    process_bucket: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Apply `process_bucket` to each bucket and collect the serialized records for each document in `found`."""

    def bucket_to_rows(bucket: pa.Table) -> Columns:
        doc_ids, records = process_bucket(bucket)
        unique_doc_ids, counts = np.unique(doc_ids, return_counts=True)
        return unique_doc_ids, binary_array(
            records[np.argsort(doc_ids)], offsets(counts)
        )

    bucket_results = map_groups(
        packets, "bucket", bucket_to_rows, "doc_id long, found binary"
    )
    return bucket_results.groupBy("doc_id").agg(F.collect_list("found").alias("found"))


@dataclass(frozen=True)
class _RepeatMatcher:
    window: int
    crowd: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _hash_blocks(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling block's key (low bit cleared) and the routing hash that determines its bucket."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        multipliers = np.array(
            [xxh3_64_intdigest(b"", position) | 1 for position in range(self.block)],
            np.uint64,
        )
        block_hashes = (
            np.correlate(word_hashes, multipliers)
            if len(words) >= self.block
            else word_hashes[:0]
        )
        return (block_hashes >> 32).astype(np.int32) & ~1, block_hashes.astype(
            np.uint32
        )

    def send_hashes(self, batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            hashed_docs = [
                self._hash_blocks(text.split()) for text in chunk["text"].to_pylist()
            ]
            (keys, routes), sizes = map(np.concatenate, zip(*hashed_docs)), [
                len(doc_keys) for doc_keys, _ in hashed_docs
            ]
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
            roles = np.concatenate(
                [
                    np.where(np.arange(size) % self.block, _PROBES, _ANCHORS)
                    for size in sizes
                ]
            )

            hashes = _full_keys(keys, routes)
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            hot_idx = np.flatnonzero(
                pc.is_in(
                    hashes, pa.array(unique_hashes[counts > CHUNK_HOT_KEY_THRESHOLD])
                )
            )
            marker_idx = hot_idx[np.unique(hashes[hot_idx], return_index=True)[1]]
            yield self._hash_packets(
                keys[marker_idx],
                routes[marker_idx],
                doc_ids[marker_idx],
                np.full(len(marker_idx), _CROWDS),
            )
            # Hot key occurrences need no lookup in their block's bucket, so route them by document id.
            doc_routes = np.repeat(
                [
                    xxh32_intdigest(b"%d" % doc_id)
                    for doc_id in chunk["doc_id"].to_pylist()
                ],
                sizes,
            )
            roles[hot_idx], routes[hot_idx] = _MEMBERS, doc_routes[hot_idx]
            yield self._hash_packets(keys, routes, doc_ids, roles)

    def _hash_packets(
        self,
        keys: np.ndarray,
        routes: np.ndarray,
        doc_ids: np.ndarray,
        roles: np.ndarray,
    ) -> Columns:
        packet_ids = routes % self.buckets * len(_ROLES) + roles
        order = np.argsort(packet_ids, kind="stable")
        packets, sizes = np.unique(packet_ids, return_counts=True)
        bounds = offsets(sizes)
        return (
            *np.divmod(packets, len(_ROLES)),
            list_array(keys[order], bounds),
            list_array(doc_ids[order], bounds),
        )

    def probe(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return document ids with the full key of each shared anchor, or with the low bit set for a hot key."""
        keys, doc_ids = (
            pc.list_flatten(packets[name]).to_numpy() for name in ("keys", "doc_ids")
        )
        roles = np.repeat(
            packets["role"].to_numpy(), pc.list_value_length(packets["keys"]).to_numpy()
        )
        anchor_keys = pa.array(keys[(roles == _ANCHORS) | (roles == _CROWDS)])
        anchor_idx = pc.index_in(keys, anchor_keys).fill_null(-1).to_numpy()
        matched_idx = np.flatnonzero((anchor_idx >= 0) & (roles != _MEMBERS))
        is_hot_occurrence = roles == _MEMBERS
        anchor_idx, matched_doc_ids = anchor_idx[matched_idx], doc_ids[matched_idx]

        def count_by_key(mask: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(anchor_idx, mask)[anchor_idx]

        representative_doc_ids = np.zeros(len(anchor_keys), np.int64)
        representative_doc_ids[anchor_idx] = matched_doc_ids
        is_hot = (count_by_key(roles[matched_idx] == _CROWDS) > 0) | (
            count_by_key() > self.crowd
        )
        is_hit = is_hot | (
            count_by_key(matched_doc_ids != representative_doc_ids[anchor_idx]) > 0
        )
        hit_keys = np.where(
            is_hot,
            keys[matched_idx] | 1,
            _full_keys(keys[matched_idx], packets["bucket"][0].as_py()),
        )
        return np.append(
            matched_doc_ids[is_hit], doc_ids[is_hot_occurrence]
        ), np.append(hit_keys[is_hit], keys[is_hot_occurrence] | 1)

    def send_hits(self, batches: Batches) -> Iterator[Columns]:
        """Yield hit packets. Text already buffered for a smaller id is a known duplicate, so only its span is sent."""
        first_doc_ids, hits, texts = {}, [], []
        for doc_id, packed, found in chain.from_iterable(
            zip(*chunk.to_pydict().values()) for chunk in iter_chunks(batches)
        ):
            words = zstandard.decompress(packed).split()
            text_hash = xxh3_64_intdigest(packed)
            duplicate_spans = []
            for route, start, stop in self._hits_in(
                words, np.frombuffer(b"".join(found), np.int64)
            ):
                text = b" ".join(words[start:stop])
                if first_doc_ids.setdefault(text, doc_id) < doc_id:
                    duplicate_spans.append((start, stop))
                else:
                    hits.append(
                        (
                            xxh32_intdigest(text) if route is None else route,
                            doc_id,
                            (text_hash, start, stop),
                        )
                    )
                    texts.append(text)
            for start, stop in _merge_spans(duplicate_spans):
                hits.append(
                    (xxh32_intdigest(b"%d" % doc_id), doc_id, (text_hash, start, stop))
                )
                texts.append(b"")
            if len(hits) >= HIT_BATCH_SIZE:
                yield self._hit_packets(
                    np.array(hits, _HIT_DTYPE), np.array(texts, object)
                )
                first_doc_ids, hits, texts = {}, [], []
        yield self._hit_packets(np.array(hits, _HIT_DTYPE), np.array(texts, object))

    def _hits_in(
        self, words: list[bytes], hit_keys: np.ndarray
    ) -> Iterator[tuple[int | None, int, int]]:
        """Yield (route, start, stop) for the context of each hit. A hot key yields each of its windows with no route.

        Only the hit with the smallest route in a window is needed, as all documents with that window select it.
        """
        if len(words) < self.window:
            return
        (keys, routes), margin = self._hash_blocks(words), self.window - self.block
        is_hit = np.isin(_full_keys(keys, routes % self.buckets), hit_keys)
        min_offsets = sliding_window_view(
            np.where(is_hit, routes, np.inf), margin + 1
        ).argmin(axis=1)
        positions = np.flatnonzero(
            is_hit
            & (
                np.bincount(
                    min_offsets + np.arange(len(min_offsets)), minlength=len(keys)
                )
                > 0
            )
        )
        starts = np.maximum(positions - margin, 0)
        stops = np.minimum(positions + self.window, len(words))
        yield from zip(routes[positions].tolist(), starts.tolist(), stops.tolist())
        hot_prefix_counts = offsets(np.isin(keys | 1, hit_keys))
        for start in np.flatnonzero(
            hot_prefix_counts[margin + 1 :] > hot_prefix_counts[: -margin - 1]
        ).tolist():
            yield None, start, start + self.window

    def _hit_packets(self, hits: np.ndarray, texts: np.ndarray) -> Columns:
        bucket_ids = hits["route"] % (self.buckets * HIT_BUCKETS_PER_BUCKET)
        buckets, sizes = np.unique(bucket_ids, return_counts=True)
        packets = np.split(np.argsort(bucket_ids, kind="stable"), np.cumsum(sizes))[:-1]
        compressed_hits = [
            zstandard.compress(hits[packet].tobytes()) for packet in packets
        ]
        return (
            buckets,
            compressed_hits,
            [zstandard.compress(b"\n".join(texts[packet])) for packet in packets],
        )

    def extend(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each confirmed hit's document id and the span of its windows that occur in an earlier document."""
        hits = np.frombuffer(
            b"".join(map(zstandard.decompress, packets["hits"].to_pylist())), _HIT_DTYPE
        )
        texts = b"\n".join(
            map(zstandard.decompress, packets["texts"].to_pylist())
        ).split(b"\n")
        doc_ids, duplicates = hits["doc_id"].tolist(), []
        for _, route_group in groupby(
            np.lexsort((doc_ids, hits["route"])).tolist(),
            hits["route"].tolist().__getitem__,
        ):
            first_doc_ids = {}
            for hit_idx in route_group:
                words, doc_id = tuple(texts[hit_idx].split()), doc_ids[hit_idx]
                windows = (
                    words[start : start + self.window]
                    for start in range(len(words) - self.window + 1)
                )
                is_duplicate = (
                    [
                        first_doc_ids.setdefault(window, doc_id) < doc_id
                        for window in windows
                    ]
                    if words
                    else [True]
                )
                if any(is_duplicate):
                    duplicates.append(
                        (
                            hit_idx,
                            is_duplicate.index(True),
                            is_duplicate[::-1].index(True),
                        )
                    )
        duplicate_idx, left_trim, right_trim = (
            np.array(duplicates, np.int32).reshape(-1, 3).T
        )
        spans = hits["span"][duplicate_idx]
        spans["start"] += left_trim
        spans["stop"] -= right_trim
        return hits["doc_id"][duplicate_idx], spans


def _full_keys(keys: np.ndarray, high_bits: np.ndarray | int) -> np.ndarray:
    return np.int64(high_bits) << 32 | keys.view(np.uint32)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _compress_texts(batches: Batches) -> Iterator[Columns]:
    compress = zstandard.ZstdCompressor().compress
    for chunk in iter_chunks(batches):
        yield chunk["doc_id"], list(map(compress, chunk["text"].to_pylist()))


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        yield chunk["doc_id"], *map(
            list,
            zip(
                *map(
                    _remove_spans_from_text,
                    chunk["text"].to_pylist(),
                    chunk["found"].to_pylist(),
                )
            ),
        )


def _remove_spans_from_text(
    packed: bytes, found: list[bytes] | None
) -> tuple[int, int, list, bytes]:
    words = zstandard.decompress(packed).split()
    hits = np.frombuffer(b"".join(found or []), _SPAN_DTYPE)
    spans = _merge_spans(
        hits[hits["text_hash"] == xxh3_64_intdigest(packed)][["start", "stop"]].tolist()
    )
    bounds = [0, *chain.from_iterable(spans), len(words)]
    remaining_words = list(
        chain.from_iterable(
            words[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    )
    return (
        len(words),
        len(words) - len(remaining_words),
        spans,
        b" ".join(remaining_words),
    )
