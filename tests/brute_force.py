"""Plain Python reference implementations used to verify the Spark results."""

import gzip
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from termheft import STOPWORDS


def words(text: str | None) -> list[str]:
    return [
        token
        for token in re.findall("[a-z0-9]+", (text or "").lower())
        if token not in STOPWORDS
    ]


def read_table(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def extract_file_lines(files: Iterable[tuple[str, bytes]]) -> list[tuple[str, str]]:
    """Return `(base name, line)` for non-hidden files directly inside a top-level directory."""
    records = []
    for path, content in files:
        name = path.rpartition("/")[2]
        if path.count("/") == 1 and name[0] not in "_.":
            content = gzip.decompress(content) if name.endswith(".gz") else content
            lines = content.removeprefix(b"\xef\xbb\xbf").splitlines()
            records += [(name, line.decode(errors="replace")) for line in lines]
    return records


class Corpus:
    def __init__(self, lines: Iterable[tuple], tokenize: Callable = words):
        counts_by_doc = defaultdict(Counter)
        for doc_id, text in lines:
            counts_by_doc[doc_id].update(tokenize(text))
        self.counts = {
            doc_id: counts_by_doc[doc_id]
            for doc_id in sorted(counts_by_doc)
            if counts_by_doc[doc_id]
        }
        self.df = Counter()
        self.cf = Counter()
        self.mass = Counter()
        for term_counts in self.counts.values():
            total = term_counts.total()
            self.df.update(term_counts.keys())
            self.cf.update(term_counts)
            self.mass.update({term: f / total for term, f in term_counts.items()})
        self.idf = {
            term: math.log(len(self.counts) / tf_sum)
            for term, tf_sum in self.mass.items()
        }
        self.terms = sorted(self.df)

    def result(self, top_n: int = 5) -> list[tuple]:
        """Return `(doc_id, term, f, total, tf, idf, tfidf, rank)`; rank is None beyond `top_n`."""
        rows = []
        for doc_id, term_counts in self.counts.items():
            total = term_counts.total()
            for rank, term in enumerate(
                sorted(term_counts, key=lambda t: (-term_counts[t], t)), 1
            ):
                tf = term_counts[term] / total
                idf = self.idf[term]
                rank = rank if rank <= top_n else None
                rows.append(
                    (doc_id, term, term_counts[term], total, tf, idf, tf * idf, rank)
                )
        return rows

    @cached_property
    def vectors(self) -> dict[str, np.ndarray]:
        """The L2-normalized, non-zero TF-IDF vectors, indexed by the sorted vocabulary."""
        term_index = {term: index for index, term in enumerate(self.terms)}
        scores = {doc_id: np.zeros(len(term_index)) for doc_id in self.counts}
        for doc_id, term, *_, tfidf, _ in self.result():
            scores[doc_id][term_index[term]] = tfidf
        return {
            doc_id: v / np.linalg.norm(v) for doc_id, v in scores.items() if v.any()
        }

    def cosines(self) -> dict[tuple[str, str], float]:
        """Return all positive pairwise cosine similarities, with each pair in both orders."""
        doc_ids = list(self.vectors)
        matrix = np.array(list(self.vectors.values())).reshape(
            len(doc_ids), len(self.terms)
        )
        similarities = matrix @ matrix.T
        return {
            (doc_ids[i], doc_ids[j]): similarities[i, j]
            for i, j in zip(*similarities.nonzero())
            if i != j
        }

    def neighbors(self, k: int) -> list[tuple]:
        """Return `(doc_id, rank, neighbor_id, cosine)` for each document's `k` nearest neighbors."""
        candidates_by_doc = defaultdict(list)
        for (doc_id, neighbor_id), cosine in self.cosines().items():
            candidates_by_doc[doc_id].append((-round(cosine, 9), neighbor_id, cosine))
        return [
            (doc_id, rank, neighbor_id, cosine)
            for doc_id, candidates in candidates_by_doc.items()
            for rank, (_, neighbor_id, cosine) in enumerate(sorted(candidates)[:k], 1)
        ]
