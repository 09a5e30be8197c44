"""Document similarity search by the cosine of TF-IDF vectors.

Comparing all documents that share a term would be quadratic, because a few terms are in most of
them. The search uses the L2 prefix filter instead (Anastasiu and Karypis, "L2AP", 2014):

* Terms are bucketed into bands from rare to common. A document's *suffix norm* (`reach`) at a term
  is the L2 norm of the part of its unit vector in that term's band or a more common one.
* From any band on, the dot product of two documents is at most the product of their suffix norms.
  They are therefore matched only on terms where that product is at least the pruning threshold
  `horizon`, and the skipped terms contribute less than that threshold.
* Pairs with a large enough partial dot product are candidates, and get their exact cosine computed.

Duplicate documents are deduplicated to one vector and expanded again at the end. Near-duplicates
differ in their rare terms and have the same counts from some band on. In a top-k search, a document
is *dominated* from a band on if k + 1 others have the same counts there and larger suffix norms.
It can then be a neighbour only through an earlier term, so pairs of dominated documents are pruned.

The vectors are partitioned into blocks of documents, each stored once with its postings. Each pair
of blocks is compared in a task that generates and verifies candidates locally, so postings and
candidates are never shuffled. Read and comparison costs are still quadratic in the block count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.types import StructField, StructType

from termheft.functions.scalars import round_for_ranking
from termheft.operators import meetings
from termheft.operators.blocks import (
    PACKED_BLOCK_SCHEMA,
    PAYLOAD_SCHEMA,
    SLOT_BITS,
    BlockedTables,
    choose_block_count,
    pack,
    map_block_pairs,
    replicate_to_blocks,
    with_block,
)
from termheft.operators.joins import lookup_join, tiled_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k_by_score, top_k
from termheft.sources.scratch import materialize

BANDS_PER_DOUBLING = 2
HORIZON_RATIO = 0.85
FLOAT_TOLERANCE = 1e-8


def find_similar_pairs(matrix: TermMatrix, threshold: float = 0.5) -> DataFrame:
    """Return `(doc_a, doc_b, cosine)` for every pair with a cosine of at least `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    space = _VectorSpace.of(matrix)
    pairs = space.pairs_from(threshold)
    if not space.groups.isEmpty():
        dup_pairs = (
            pairs.filter("has_copies")
            .drop("has_copies")
            .unionByName(space.self_pairs())
        )
        unique_pairs = pairs.filter(~col("has_copies")).drop("has_copies")
        pairs = unique_pairs.unionByName(_expand_duplicate_pairs(dup_pairs, space))
    return pairs.select(
        least("a", "b").alias("doc_a"), greatest("a", "b").alias("doc_b"), "cosine"
    )


def nearest_neighbors(
    matrix: TermMatrix, k: int = 5, horizon: float = 0.33, evidence: float = 0.07
) -> DataFrame:
    """Return up to `k` similar documents for each document, with their exact cosine.

    Recall is guaranteed for neighbours with a cosine of at least `horizon + evidence`. A less
    similar one is found if the rarer terms contribute at least `evidence` to its cosine, which is
    nearly always the case.
    """
    space = _VectorSpace.of(matrix, n_rivals=k + 1)
    neighbors = space.nearest(k, horizon, evidence)
    if not space.groups.isEmpty():
        neighbors = _expand_duplicate_neighbors(
            neighbors.drop("rank").unionByName(space.self_pairs()), space, k
        )
    return neighbors.select(
        col("a").alias("doc_id"), "rank", col("b").alias("neighbor_id"), "cosine"
    )


@dataclass(frozen=True)
class _VectorSpace:
    """The distinct non-zero unit vectors of a corpus.

    `docs` maps each document to a numeric `key` and the `signature` of its vector. `groups` lists
    the signatures shared by several documents, with the smallest id as representative (`leader`).
    `blocks` holds the vectors. `n_rivals` is the number of documents it takes to dominate another;
    None disables dominance pruning.
    """

    docs: DataFrame
    groups: DataFrame
    blocks: BlockedTables
    n_rivals: int | None

    @classmethod
    def of(cls, matrix: TermMatrix, n_rivals: int | None = None) -> "_VectorSpace":
        band = floor(log2("df") * BANDS_PER_DOUBLING).cast("int").alias("band")
        terms = matrix.weights.filter(col("idf") > 0).select("term", "df", "idf", band)
        terms = materialize(
            terms.withColumn("term_key", monotonically_increasing_id()), "terms"
        )
        n_blocks = choose_block_count(matrix.cells)
        cells = with_block(
            matrix.cells.select("doc_id", "term", "f", "total").dropna(), n_blocks
        )
        raw_blocks = BlockedTables(
            pack(cells=cells, terms=replicate_to_blocks(terms, cells, "term")), n_blocks
        )
        blocks = BlockedTables(
            materialize(raw_blocks.apply(meetings.encode, PAYLOAD_SCHEMA), "vectors"),
            n_blocks,
        )

        docs = blocks.apply(
            meetings.profiles, _signature_schema(cells, "key long, n_terms long")
        )
        docs = docs.withColumn("signature", array("high", "low")).drop("high", "low")
        docs = materialize(docs, "profiles")
        groups = docs.groupBy("signature").agg(
            F.min("doc_id").alias("leader"), count("*").alias("n_copies")
        )
        groups = materialize(groups.filter(col("n_copies") > 1), "copies")
        return cls(docs, groups, blocks, n_rivals)

    @property
    def members(self) -> DataFrame:
        """`(leader, doc_id)` for every document. One without duplicates represents itself."""
        return _with_representatives(self.docs, self.groups).select("leader", "doc_id")

    def self_pairs(self) -> DataFrame:
        """Pair the representative of each duplicate group with itself."""
        return self.groups.select("leader", "leader", lit(1.0)).toDF("a", "b", "cosine")

    def pairs_from(self, threshold: float) -> DataFrame:
        """Materialize `(a, b, cosine, has_copies)` for vector pairs at or above the threshold."""
        horizon = HORIZON_RATIO * threshold
        pair_filter = partial(meetings.reaching, threshold)
        candidates = self._candidates(horizon, threshold - horizon, pair_filter)
        return materialize(
            candidates.filter(round_for_ranking("cosine") >= threshold), "pairs"
        )

    def nearest(self, k: int, horizon: float, evidence: float) -> DataFrame:
        """Materialize `(a, b, cosine, rank)` for each vector's top `k` candidates."""
        directions = [
            struct(col(x).alias("a"), col(y).alias("b")) for x, y in ("ab", "ba")
        ]
        candidates = self._candidates(horizon, evidence, partial(meetings.leading, k))
        directed_pairs = candidates.select(inline(array(*directions)), "cosine")
        return materialize(
            top_k_by_score(directed_pairs, k, ["a"], "cosine", "b"), "near"
        )

    def _candidates(
        self, horizon: float, evidence: float, pair_filter: Callable | None = None
    ) -> DataFrame:
        """Return `(a, b, cosine, has_copies)` for the candidate pairs that pass `pair_filter`.

        A pair is a candidate if its partial dot product is at least `evidence`.
        """
        horizon = max(horizon - FLOAT_TOLERANCE, 0)
        id_type = self.docs.schema["doc_id"].dataType
        id_fields = [StructField(side, id_type) for side in ("a", "b")]
        schema = StructType(
            [*id_fields, *StructType.fromDDL("cosine double, has_copies boolean")]
        )
        compare = partial(
            meetings.compare, horizon, evidence - FLOAT_TOLERANCE, pair_filter
        )
        return map_block_pairs(
            self._index(horizon), meetings.BlockIndex, compare, schema
        )

    def _index(self, horizon: float) -> DataFrame:
        """Materialize the packed index of each block that can produce a candidate pair."""
        duplicates = lookup_join(self.docs, self.groups, ["signature"], uses="n_copies")
        is_representative = (col("doc_id") == col("leader")).alias("is_leader")
        side_inputs = {
            "copies": duplicates.select(
                _block_from_key("key"), "key", is_representative
            )
        }
        if self.n_rivals:
            schema = _signature_schema(self.docs, "key long, band int, reach double")
            suffixes = self.blocks.apply(partial(meetings.tails, horizon), schema)
            side_inputs["outdone"] = _first_dominated_band(
                materialize(suffixes, "tails"), self.n_rivals
            )
        packed_blocks = self.blocks.apply(
            partial(meetings.index, horizon), PACKED_BLOCK_SCHEMA, pack(**side_inputs)
        )
        return materialize(packed_blocks, "index")


def _block_from_key(key: str) -> Column:
    return shiftright(key, SLOT_BITS).cast("int").alias("block")


def _signature_schema(docs: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema of `doc_id`, the given columns, and the two halves of a 128-bit signature."""
    other_fields = StructType.fromDDL(f"{columns_ddl}, high long, low long")
    return StructType([docs.schema["doc_id"], *other_fields])


def _first_dominated_band(suffixes: DataFrame, n_rivals: int) -> DataFrame:
    """Find the first `band` from which each document is dominated.

    That is where `n_rivals` other documents have the same counts and larger suffix norms.
    """
    top_suffixes = top_k_by_score(
        suffixes, n_rivals, ["high", "low"], "reach", "doc_id"
    )
    dominated = suffixes.join(top_suffixes, ["key", "band"], "left_anti")
    return dominated.groupBy(_block_from_key("key"), "key").agg(
        F.min("band").alias("band")
    )


def _with_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    members = lookup_join(docs, groups, ["signature"], "left", uses="n_copies")
    return members.withColumn("leader", coalesce("leader", "doc_id"))


def _expand_duplicate_pairs(pairs: DataFrame, space: _VectorSpace) -> DataFrame:
    """Expand pairs of deduplicated vectors into all the corresponding document pairs."""
    members = materialize(space.members, "members")
    for side in ("a", "b"):
        pairs = tiled_join(
            materialize(pairs, "pairs"), members.toDF(side, f"doc_{side}"), side
        )
    is_unique_pair = (col("a") != col("b")) | (col("doc_a") < col("doc_b"))
    return (
        pairs.filter(is_unique_pair)
        .select("doc_a", "doc_b", "cosine")
        .toDF("a", "b", "cosine")
    )


def _expand_duplicate_neighbors(
    neighbors: DataFrame, space: _VectorSpace, k: int
) -> DataFrame:
    """Expand the neighbours of deduplicated vectors into the neighbours of each document.

    Duplicates tie and ties go to the smaller id, so only the first `k + 1` duplicates of a vector
    can be in any document's top `k`. The extra one allows for dropping the self-match.
    """
    members = materialize(space.members, "members")
    top_members = (
        top_k(members, k + 1, ["leader"], ["doc_id"]).drop("rank").toDF("b", "neighbor")
    )
    expanded = lookup_join(neighbors, top_members, ["b"])
    candidates = top_k_by_score(expanded, k + 1, ["a"], "cosine", "neighbor").select(
        "a", "neighbor", "cosine"
    )
    candidates = materialize(candidates.toDF("leader", "b", "cosine"), "offers")
    doc_pairs = lookup_join(members.toDF("leader", "a"), candidates, ["leader"])
    return top_k_by_score(
        doc_pairs.filter(col("a") != col("b")), k, ["a"], "cosine", "b"
    )
