"""Schemas and storage layout of the six relations produced by a weighting run."""

from collections.abc import Mapping
from dataclasses import dataclass

DEFAULT_TOP_N = 5
COUNTING_FOLDER = "step1"


@dataclass(frozen=True, eq=False)
class Relation:
    """A stored relation's ordered schema, output directory and file name prefix."""

    name: str
    fields: Mapping[str, str]
    folder: str
    prefix: str = "part-"

    @property
    def columns(self) -> list[str]:
        return list(self.fields)


# Downstream tools depend on the field order, directory names and file prefixes.
COUNTS = Relation(
    "counts",
    {"term": "string", "doc_id": "string", "f": "bigint"},
    "step1/tfraw",
    "tfraw",
)
TOTALS = Relation(
    "totals", {"doc_id": "string", "total": "bigint"}, "step1/doctotal", "doctotal"
)
TF = Relation("tf", {"term": "string", "doc_id": "string", "tf": "double"}, "step2_tf")
IDF = Relation("idf", {"term": "string", "idf": "double"}, "step3_idf")
TFIDF = Relation(
    "tfidf", {"doc_id": "string", "term": "string", "tfidf": "double"}, "step4_tfidf"
)
TOP = Relation(
    "top",
    {"doc_id": "string", "rank": "int", "term": "string", "f": "bigint"},
    "top{top_n}_freq",
)
RUN_RELATIONS = (COUNTS, TOTALS, TF, IDF, TFIDF, TOP)

RESCORED = Relation(
    "score",
    {"doc_id": "string", "term": "string", "tf": "double", "tfidf": "double"},
    TFIDF.folder,
)
KEYWORDS = Relation(
    "keywords",
    {"doc_id": "string", "rank": "int", "term": "string", "tfidf": "double"},
    "top{top_n}_tfidf",
)
