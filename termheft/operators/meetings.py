"""Executor-side kernels for each step of the search that `similarity` documents and orchestrates.

A block has `docs`, `terms` and `cells` tables, where a cell's `doc` and `term` are row indices into
the first two. A document's cells are sorted from its most common frequency band to its rarest, and
its `key` is its block id followed by its row index.

`reach` is a prefix norm: the L2 norm of a document's unit vector over a band and all more common
bands. `horizon` is the pruning threshold for prefix norms and their products.
"""

import sys
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from termheft.operators.blocks import (
    SLOT_BITS,
    pack_block,
    factorize,
    index_in,
    concat_ranges,
    serialize_tables,
)

CHUNK_ROWS = 1 << 15
CHUNK_PAIRS = 1 << 18
FILTER_SLOTS = 1 << 17
SEARCH_TOLERANCE = 1e-6

# Pickle by value so that the executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode(block: int, cells: pa.Table, terms: pa.Table | None = None):
    """Dictionary-encode and serialize a block, dropping cells whose term has no weight."""
    if terms is None:
        return None
    terms = terms.sort_by([("band", "descending"), ("term_key", "ascending")])
    term_idx = index_in(cells["term"], terms["term"])
    cells = cells.filter(term_idx >= 0)
    term_idx = term_idx[term_idx >= 0]
    doc_idx, doc_ids = factorize(cells["doc_id"])
    squared_norms = np.bincount(
        doc_idx, (cells["f"].to_numpy() * terms["idf"].to_numpy()[term_idx]) ** 2
    )
    totals = cells["total"].take(np.unique(doc_idx, return_index=True)[1])
    docs = pa.table(
        {"doc_id": doc_ids, "total": totals, "length": np.sqrt(squared_norms)}
    )
    cells = pa.table({"doc": doc_idx, "term": term_idx, "f": cells["f"]}).take(
        np.lexsort([term_idx, doc_idx])
    )
    terms = terms.drop_columns("term")
    return serialize_tables(
        {"cells": (block, cells), "docs": (block, docs), "terms": (block, terms)}
    )


def profiles(block: int, cells: pa.Table, docs: pa.Table, terms: pa.Table) -> list:
    """Return each document's id, key, term count and a hash signature of its term frequencies."""
    vectors = _BlockVectors(block, cells, docs, terms)
    tf = vectors.f / docs["total"].to_numpy()[vectors.doc]
    signature_parts = [
        np.add.reduceat(x, vectors.starts).view(np.int64) for x in vectors.hashes(tf)
    ]
    return [docs["doc_id"], vectors.keys, vectors.sizes, *signature_parts]


def tails(
    horizon: float, block: int, cells: pa.Table, docs: pa.Table, terms: pa.Table
) -> list:
    """Return id, key, band, norm and count signature of each prefix with norm >= `horizon`."""
    vectors = _BlockVectors(block, cells, docs, terms)
    band_starts = vectors.band_starts[vectors.reach[vectors.band_starts] >= horizon]
    signature_parts = [
        vectors.onward(x)[band_starts].view(np.int64) for x in vectors.hashes(vectors.f)
    ]
    doc_idx = vectors.doc[band_starts]
    return [
        docs["doc_id"].take(doc_idx),
        vectors.keys[doc_idx],
        vectors.band[band_starts],
        vectors.reach[band_starts],
        *signature_parts,
    ]


def index(
    horizon: float, block: int, cells, docs, terms, copies=None, outdone=None
) -> list | None:
    """Pack a block's shared-term cells and the inverted index used to generate candidates.

    Each term has two posting lists, keyed by `place`. Dominated (`outdone`) documents are indexed
    in the odd list and never probe it.
    """
    vectors = _BlockVectors(block, cells, docs, terms)
    is_dominated = np.zeros(len(cells), bool)
    dominated_norms = np.zeros(len(docs))
    if outdone is not None:
        row_idx = index_in(pa.array(vectors.keys), outdone["key"])[vectors.doc]
        is_dominated = (row_idx >= 0) & (
            vectors.band >= outdone["band"].to_numpy()[row_idx]
        )
        np.maximum.at(
            dominated_norms, vectors.doc[is_dominated], vectors.reach[is_dominated]
        )
    has_duplicates = np.zeros(len(docs), bool)
    is_representative = np.ones(len(docs), bool)
    if copies is not None:
        doc_idx = copies["key"].to_numpy() - vectors.keys[0]
        has_duplicates[doc_idx], is_representative[doc_idx] = (
            True,
            copies["is_leader"].to_numpy(),
        )

    cell_mask = vectors.is_shared & is_representative[vectors.doc]
    list_keys = (2 * vectors.term_key + is_dominated)[cell_mask]
    prefix_norms = vectors.reach[cell_mask]
    cell_idx = np.flatnonzero(prefix_norms >= horizon)
    if not len(cell_idx):
        return None
    cell_idx = cell_idx[np.lexsort([prefix_norms[cell_idx], list_keys[cell_idx]])]
    doc_metadata = {
        "n_terms": vectors.sizes,
        "outdone_reach": dominated_norms,
        "has_copies": has_duplicates,
    }
    return pack_block(
        block,
        cells=cells.filter(cell_mask),
        docs=pa.table(
            {"doc_id": docs["doc_id"], "length": vectors.lengths, **doc_metadata}
        ),
        terms=terms.select(["term_key", "idf"]).slice(
            0, vectors.term[cell_mask].max() + 1
        ),
        postings=pa.table(
            {
                "place": list_keys[cell_idx],
                "reach": prefix_norms[cell_idx],
                "cell": cell_idx.astype(np.int32),
            }
        ),
    )


class BlockIndex:
    """A block's `index` output as arrays, with postings sorted by `place` and then `reach`."""

    def __init__(self, block: int, cells, docs, terms, postings):
        self.block = block
        self.doc_ids = docs["doc_id"]
        self.term_keys = terms["term_key"]
        norms, self.n_terms, self.outdone_reach, self.has_copies = (
            docs[name].to_numpy()
            for name in ("length", "n_terms", "outdone_reach", "has_copies")
        )
        doc_idx, self.term, counts = (x.to_numpy() for x in cells.columns)
        self.weight = counts * terms["idf"].to_numpy()[self.term] / norms[doc_idx]
        self.present = doc_idx.astype(np.int64) * len(terms) + self.term
        self.sizes = np.bincount(doc_idx, minlength=len(docs))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place, self.reach, cell_idx = (x.to_numpy() for x in postings.columns)
        self.posted_doc, self.posted_weight = (
            doc_idx[cell_idx].astype(np.int64),
            self.weight[cell_idx],
        )

    @cached_property
    def line(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The posting list keys, their end offsets, and an ascending search key for each posting.

        Each list has a disjoint range of search keys, within which postings sort by prefix norm.
        """
        list_idx, list_keys = factorize(pa.chunked_array([self.place]))
        return list_keys, np.cumsum(np.bincount(list_idx)), 4.0 * list_idx + self.reach


def compare(
    horizon: float,
    evidence: float,
    wanted: Callable | None,
    host: BlockIndex,
    guest: BlockIndex,
) -> Iterator[list]:
    """Yield the ids and exact cosine of two blocks' candidates, and whether either has duplicates.

    `guest` is the probe side and `host` the indexed side. The optional filter
    `wanted(a, b, cosines)` selects which pairs of each chunk the task emits.
    """
    guest_to_host_term = index_in(guest.term_keys, host.term_keys)
    host_to_guest_term = index_in(host.term_keys, guest.term_keys)
    for pair_ids in _coalesce_chunks(_candidates(horizon, evidence, host, guest)):
        a, b = np.divmod(pair_ids, len(host.doc_ids))
        cosines = np.empty(len(pair_ids))
        is_shorter = guest.n_terms[a] <= host.n_terms[b]
        cosines[is_shorter] = _exact_cosines(
            guest, a[is_shorter], host, b[is_shorter], guest_to_host_term
        )
        cosines[~is_shorter] = _exact_cosines(
            host, b[~is_shorter], guest, a[~is_shorter], host_to_guest_term
        )
        if wanted:
            mask = wanted(a, b, cosines)
            a, b, cosines = a[mask], b[mask], cosines[mask]
        has_duplicates = guest.has_copies[a] | host.has_copies[b]
        yield [guest.doc_ids.take(a), host.doc_ids.take(b), cosines, has_duplicates]


def reaching(
    threshold: float, a: np.ndarray, b: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose cosine may meet the threshold after rounding."""
    return cosines >= threshold - SEARCH_TOLERANCE


def leading(k: int, a: np.ndarray, b: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that may be in either document's top `k` after rounding."""
    mask = np.zeros(len(cosines), bool)
    for doc_idx in (a, b):
        order = np.lexsort([-cosines, doc_idx])
        sizes = np.bincount(doc_idx)
        cutoff_idx = (np.cumsum(sizes) - sizes + np.minimum(sizes, k) - 1)[doc_idx]
        mask |= cosines >= cosines[order[cutoff_idx]] - SEARCH_TOLERANCE
    return mask


class _BlockVectors:
    """A block's cells as arrays, with each cell's normalized `weight` and prefix norm (`reach`)."""

    def __init__(self, block: int, cells: pa.Table, docs: pa.Table, terms: pa.Table):
        self.doc, self.term, self.f = (
            x.to_numpy().astype(np.int64) for x in cells.columns
        )
        self.term_key, self.band, idf, doc_freq = (
            terms[name].to_numpy()[self.term]
            for name in ("term_key", "band", "idf", "df")
        )
        self.is_shared = doc_freq > 1
        self.keys = (block << SLOT_BITS) + np.arange(len(docs))
        self.lengths, self.sizes = docs["length"].to_numpy(), np.bincount(self.doc)
        self.starts = np.cumsum(self.sizes) - self.sizes
        boundaries = np.diff(self.doc, prepend=-1) | np.diff(self.band, prepend=-1)
        self.band_starts = np.flatnonzero(boundaries)
        self.weight = self.f * idf / self.lengths[self.doc]
        self.reach = np.sqrt(self.onward(self.weight**2))

    def onward(self, values: np.ndarray) -> np.ndarray:
        """Return each cell's per-document prefix sum over its band and all more common bands."""
        sums = np.add.reduceat(values, self.band_starts)
        doc_idx = self.doc[self.band_starts]
        band_ranks = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        for rank in range(1, band_ranks.max() + 1):
            idx = np.flatnonzero(band_ranks == rank)
            sums[idx] += sums[idx - 1]
        return np.repeat(sums, np.diff(self.band_starts, append=len(values)))

    def hashes(self, values: np.ndarray) -> list[np.ndarray]:
        """Return two independent 64-bit hashes of each cell's term and value."""
        term_bits = self.term_key.view(np.uint64)
        value_bits = values.view(np.uint64)
        return [
            _splitmix64(_splitmix64(term_bits) ^ value_bits),
            _splitmix64(_splitmix64(~value_bits) ^ term_bits),
        ]


def _candidates(
    horizon: float, evidence: float, host: BlockIndex, guest: BlockIndex
) -> Iterator[np.ndarray]:
    """Yield chunks of the pairs whose partial dot product is at least `evidence`.

    Each pair is encoded as one integer, ordered by guest and then by host document. A pair of
    dominated documents that may have skipped a posting match is a candidate regardless of score.
    """
    may_miss_matches = guest.outdone_reach.max() * host.outdone_reach.max() >= horizon
    for guest_idx, host_idx in _iter_matching_postings(horizon, host, guest):
        a = guest.posted_doc[guest_idx]
        b = host.posted_doc[host_idx]
        partial_scores = guest.posted_weight[guest_idx] * host.posted_weight[host_idx]
        if may_miss_matches:
            partial_scores[
                guest.outdone_reach[a] * host.outdone_reach[b] >= horizon
            ] = np.inf
        pair_ids = a * len(host.doc_ids) + b
        # Prefilter by hash slot to shrink the sort. Collisions only overestimate, so no pair is lost.
        slots = pair_ids & (FILTER_SLOTS - 1)
        candidate_idx = np.flatnonzero(
            np.bincount(slots, partial_scores)[slots] >= evidence
        )
        candidate_idx = candidate_idx[
            guest.reach[guest_idx[candidate_idx]] * host.reach[host_idx[candidate_idx]]
            >= horizon
        ]
        if host.block == guest.block:
            candidate_idx = candidate_idx[a[candidate_idx] < b[candidate_idx]]
        pair_ids, inverse = np.unique(pair_ids[candidate_idx], return_inverse=True)
        yield pair_ids[np.bincount(inverse, partial_scores[candidate_idx]) >= evidence]


def _iter_matching_postings(
    horizon: float, host: BlockIndex, guest: BlockIndex
) -> Iterator[tuple]:
    """Yield chunks of matching guest and host postings whose norm product may meet `horizon`.

    Every guest posting probes its term's even list, and non-dominated ones also probe the odd list.
    All probes of a document are in the same chunk.
    """
    host_list_keys, host_ends, search_keys = host.line
    guest_list_keys, guest_ends, _ = guest.line
    probe_keys = guest_list_keys.to_numpy()
    n_postings = np.diff(guest_ends, prepend=0)
    even_idx, odd_idx = (
        index_in(pa.array(x), host_list_keys) for x in (probe_keys & ~1, probe_keys | 1)
    )
    list_idx = np.repeat(
        [even_idx, np.where(probe_keys % 2, -1, odd_idx)], n_postings, axis=1
    )
    guest_idx = np.nonzero(list_idx >= 0)[1]
    list_idx = list_idx[list_idx >= 0]
    starts = np.searchsorted(
        search_keys,
        4.0 * list_idx + horizon / guest.reach[guest_idx] - SEARCH_TOLERANCE,
    )
    sizes = host_ends[list_idx] - starts
    order = np.flatnonzero(sizes)
    order = order[np.argsort(guest.posted_doc[guest_idx[order]])]
    guest_idx = guest_idx[order]
    for range_idx, host_idx in _iter_range_chunks(
        starts[order], sizes[order], together=guest.posted_doc[guest_idx]
    ):
        yield guest_idx[range_idx], host_idx


def _exact_cosines(
    probe: BlockIndex, a: np.ndarray, target: BlockIndex, b: np.ndarray, term_mapping
) -> np.ndarray:
    """Compute the exact cosine of each pair by looking up the terms of `a` in `b`."""
    cosines, order = np.zeros(len(a)), np.argsort(b)
    for range_idx, probe_idx in _iter_range_chunks(
        probe.starts[a[order]], probe.sizes[a[order]]
    ):
        pair_idx = order[range_idx]
        term_idx = term_mapping[probe.term[probe_idx]]
        lookup_keys = b[pair_idx] * len(target.term_keys) + term_idx
        target_idx = np.minimum(
            np.searchsorted(target.present, lookup_keys), len(target.present) - 1
        )
        matches = np.flatnonzero(
            (target.present[target_idx] == lookup_keys) & (term_idx >= 0)
        )
        np.add.at(
            cosines,
            pair_idx[matches],
            probe.weight[probe_idx[matches]] * target.weight[target_idx[matches]],
        )
    return cosines


def _coalesce_chunks(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small chunks into batches large enough to verify efficiently."""
    buffer, n_pairs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_pairs += len(chunk)
        if n_pairs >= CHUNK_PAIRS:
            yield np.concatenate(buffer)
            buffer, n_pairs = [], 0
    if n_pairs:
        yield np.concatenate(buffer)


def _iter_range_chunks(
    starts: np.ndarray, sizes: np.ndarray, together=None
) -> Iterator[tuple]:
    """Expand ranges into chunks of `(range indices, positions)`.

    `together` is an optional sorted array of group keys. Ranges with equal keys share a chunk.
    """
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_ROWS
    if together is not None:
        chunk_ids = chunk_ids[np.searchsorted(together, together)]
    for range_idx in np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        yield np.repeat(range_idx, sizes[range_idx]), concat_ranges(
            starts[range_idx], sizes[range_idx]
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
