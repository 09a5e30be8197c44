"""Term weighting for large text corpora on Apache Spark."""

from termheft.functions.text import (
    STOPWORDS,
    HashingTokenizer,
    PhraseTokenizer,
    Tokenizer,
)
from termheft.operators.matrix import TermMatrix
from termheft.plans.outputs import Outputs, StageFailed
from termheft.plans.rescoring import score_corpus
from termheft.session import build_session

__all__ = [
    "STOPWORDS",
    "HashingTokenizer",
    "Outputs",
    "PhraseTokenizer",
    "StageFailed",
    "TermMatrix",
    "Tokenizer",
    "build_session",
    "score_corpus",
]
