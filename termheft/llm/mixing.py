"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, reshuffled every epoch. An entry's virtual finish time is
its source's cumulative word count up to and including that entry, divided by the source's weight.
All entries are sorted by finish time and truncated at the budget, so both the whole mix and every
contiguous range of it have the intended proportions (Demers, Keshav and Shenker, 1989).

Both cumulative sums come from range-partitioned sorts of narrow rows, so a source never has to fit
in a single task and the number of sources is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from termheft.llm.columns import quoted
from termheft.llm.prefix_scan import with_prefix_sums
from termheft.operators.joins import lookup_join, salted_join
from termheft.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WeightFunction = Callable[[Column, Column], Column]
"""Maps a source's name and zero-based rank (in code point order, nulls last) to its weight."""


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` to the sources in round-robin order."""
    return lambda name, rank: lit([float(x) for x in cycle])[
        (rank % len(cycle)).cast("int")
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name. Unlisted sources and the null source get `default`."""
    entries = [x for name, weight in weights.items() for x in (name, float(weight))]
    return lambda name, rank: coalesce(
        create_map(*map(lit, entries))[name], lit(default)
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of `docs`. `schedule` has one row for each time a document is sampled."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken, copies, source)` for every input row."""
        copies = self.schedule.groupBy("serial").agg(count("*").alias("copies"))
        doc_stats = self.sizes.join(copies, "serial", "left").fillna(0, "copies")
        sampled_words = (col("copies") * col("size")).alias("taken")
        return lookup_join(doc_stats, self.sources, ["queue"], uses="n_docs").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "queue.source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, unchanged, in mix order and repeated as often as they are sampled.

        A row is scheduled at most once per epoch, so only duplicate rows can cause join key skew.
        """
        keyed_docs = self.docs.select(
            _row_fingerprint(self.docs), struct("*").alias("row")
        )
        positions = self.schedule.select("identity", "words_before")
        if self.sizes.groupBy("identity").count().filter("count > 1").isEmpty():
            mixed = positions.join(keyed_docs.hint("merge"), "identity")
        else:
            mixed = salted_join(
                positions,
                keyed_docs.dropDuplicates(["identity"]),
                ["identity"],
                self.sizes,
            )
        return mixed.orderBy("words_before").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `(doc_id, text, source)` rows with a budget of `share` times their word count.

    A source's target is its weighted share of the budget, capped at `max_epochs` times its size;
    any shortfall is redistributed to the others by weight. Documents are never split, so a source
    ends within one document of its target. The mix is deterministic for the same rows and `seed`.

    Null is treated as a separate source, and a source without a positive weight has target 0. A
    null or blank text has size 0 and is never sampled. Duplicate rows and rows with a null id all
    count as documents. Other columns pass through unchanged, and empty input gives an empty mix.
    """
    if max_epochs < 1 or share < 0:
        raise ValueError("max_epochs must be at least 1 and share at least 0")
    sizes = docs.select(
        _row_fingerprint(docs),
        struct("source").alias("queue"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        monotonically_increasing_id().alias("serial"),
    )
    sizes = materialize(sizes, "sizes")
    sources, budget = _plan_sources(sizes, weights, share, max_epochs)

    entries = sizes.filter(col("size") > 0).withColumn(
        "epoch", explode(sequence(lit(1), lit(max_epochs)))
    )
    entries = lookup_join(entries, sources, ["queue"], uses="n_docs")
    entries = entries.filter(col("epoch") <= col("n_epochs")).withColumn(
        "lot", xxhash64(lit(seed), "epoch", "identity.doc_id")
    )
    queued = with_prefix_sums(
        entries.drop("queue", "n_docs", "source_size", "n_epochs"),
        ["queue_start", "epoch", "lot", "identity", "serial"],
        {"queued_before": col("size")},
    )
    queue_offset = col("queued_before") - col("queue_start")
    finish_time = ((queue_offset + col("size")) / col("weight")).alias("finish")
    eligible = queued.filter(queue_offset < col("target")).select(
        "serial", "identity", "size", finish_time
    )
    interleaved = with_prefix_sums(
        eligible, ["finish", "identity", "serial"], {"words_before": col("size")}
    )
    schedule = interleaved.filter(col("words_before") + col("size") / 2 <= budget)
    return MixPlan(docs, sizes, sources, schedule)


def _plan_sources(
    sizes: DataFrame, weights: WeightFunction, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Compute per-source targets by water-filling and return them with the word budget.

    A target is the lesser of a source's capacity and `level` times its weight. Sources are sorted
    by capacity per unit of weight. Assuming that all sources before a given one are exhausted gives
    a lower bound on the level, and the largest of these bounds is the level itself.
    """
    sources = sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    ranked = with_prefix_sums(
        sources, [col("queue.source").asc_nulls_last()], {"rank": lit(1)}
    )
    raw_weight = weights(col("queue.source"), col("rank")).cast("double")
    weight = col("weight")
    size = col("source_size")
    capacity = when(weight > 0, max_epochs * size).otherwise(0)
    cumulative = with_prefix_sums(
        ranked.withColumn("weight", greatest(raw_weight, lit(0.0))),
        [try_divide(capacity, weight), "rank"],
        {"supply_before": capacity, "weight_before": weight},
    )
    n_words, total_weight = cumulative.agg(F.sum(size), F.sum(weight)).first()
    budget = share * (n_words or 0)
    lower_bound = try_divide(
        budget - col("supply_before"), (total_weight or 0) - col("weight_before")
    )
    level = cumulative.agg(F.max(lower_bound)).first()[0] or 0.0

    target = least(capacity, level * weight)
    n_epochs = coalesce(ceil(try_divide(target, size)), lit(0))
    planned = cumulative.select(
        "queue",
        "rank",
        "n_docs",
        size,
        weight,
        target.alias("target"),
        n_epochs.alias("n_epochs"),
    )
    with_offsets = with_prefix_sums(
        planned, ["rank"], {"queue_start": col("n_epochs") * size}
    )
    return materialize(with_offsets.drop("rank"), "sources"), budget


def _row_fingerprint(docs: DataFrame) -> Column:
    """Build a compact join key that identifies equal rows. As a struct, it is null-safe on ids.

    The key is cast to the type it has after materialization. Otherwise a join would add an implicit
    cast and an extra shuffle.
    """
    other_columns_json = to_json(
        struct(*(quoted(name) for name in docs.drop("text").columns))
    )
    key = struct("doc_id", xxhash64("text", other_columns_json))
    return key.cast("struct<doc_id long, content long>").alias("identity")
