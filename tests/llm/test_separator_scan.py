import numpy as np
import pytest

from termheft.llm.separator_scan import count_tokens
from tests.support import collect_sorted, write_files

END = 9
FILES = {
    "a plain%20+.bin": [1, 2, END, 3, END, END, 4, 5, 6, END],
    "b empty.bin": [],
    "c long.bin": [END, *[7] * 50, END, 1],
    "d open.bin": [1, 1, 1, 1],
    "e random.bin": np.random.default_rng(0).integers(0, 10, 400).tolist(),
}


def scan_sequentially(files: dict[str, list[int]]) -> list[tuple]:
    docs = []
    for name, ids in files.items():
        start = 0
        for offset, id_ in enumerate(ids):
            if id_ == END:
                docs.append((name, start, offset - start, True))
                start = offset + 1
        if start < len(ids):
            docs.append((name, start, len(ids) - start, False))
    return [(doc_index, *row) for doc_index, row in enumerate(docs)]


@pytest.mark.parametrize(
    "block_ids, dtype", [(1, "<u2"), (4, "<u4"), (7, ">u2"), (1000, "<u2")]
)
def test_token_counts_are_independent_of_block_size(spark, tmp_path, block_ids, dtype):
    input_dir = write_files(
        tmp_path, {name: np.array(ids, dtype).tobytes() for name, ids in FILES.items()}
    )
    actual = collect_sorted(count_tokens(spark, input_dir, END, dtype, block_ids))
    assert [
        (n, file.rpartition("/")[2], *rest) for n, file, *rest in actual
    ] == scan_sequentially(FILES)


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).isEmpty()


def test_file_with_truncated_token_id_raises(spark, tmp_path):
    with pytest.raises(Exception, match="multiple of element size"):
        count_tokens(spark, write_files(tmp_path, {"torn.bin": b"\x01\x00\x02"}), END)
