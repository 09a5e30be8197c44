"""Document upserts and deletes, as CDC rows of `(change_id, doc_id, changed_at, removed, text)`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.counting import count_whole_documents
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k
from termheft.sources.scratch import materialize


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document, breaking ties by the highest `change_id`."""
    changes = changes.select("change_id", "doc_id", "changed_at", "removed", "text")
    return top_k(changes, 1, ["doc_id"], [desc("changed_at"), desc("change_id")]).drop(
        "rank"
    )


def filter_newer_changes(latest_changes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Keep the changes that are newer than their document's current revision, if it has one."""
    revision = struct("changed_at", "change_id")
    current_revisions = revisions.select("doc_id", revision.alias("known"))
    is_newer = col("known").isNull() | (revision > col("known"))
    return (
        latest_changes.join(current_revisions, "doc_id", "left")
        .filter(is_newer)
        .drop("known")
    )


def count_upserted_documents(
    latest_changes: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Count the terms in the new text of upserted documents, ignoring deletes."""
    upserts = latest_changes.filter(~col("removed")).select("doc_id", "text")
    return count_whole_documents(upserts, tokenizer)


def apply_changes(
    matrix: TermMatrix, changes: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> TermMatrix:
    """Return the matrix with all changes applied, without recounting unchanged documents."""
    latest_changes = materialize(get_latest_changes(changes), "changes")
    unchanged_cells = lookup_join(
        matrix.cells.drop("tf"),
        latest_changes.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    upserted_cells = materialize(
        count_upserted_documents(latest_changes, tokenizer), "cells"
    )
    return TermMatrix(unchanged_cells.unionByName(upserted_cells))
