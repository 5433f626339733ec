import numpy as np
import pytest

from clicklens.llm.token_files import document_lengths, scan_separators


def test_documents_are_stitched_across_blocks(spark, tmp_path):
    rng, want = np.random.default_rng(5), []
    for name, lengths, closed in (("a.bin", [0, 3, 0, 0, 5000, 1], True), ("b.bin", [2500, 7], False), ("c.bin", [], True), ("d.bin", rng.integers(0, 9, 3000).tolist(), True)):
        ids, at = [], 0
        for i, n in enumerate(lengths):
            ids += [*rng.integers(0, 99, n).tolist(), 99]
            want.append((name, i, at, n))
            at += n + 1
        np.array(ids if closed else ids[:-1], "<u2").tofile(tmp_path / name)
    for size in (2, 64, 4_000_000):  # a document spans up to 2,500 blocks
        got = document_lengths(scan_separators(spark, str(tmp_path), 99, block_tokens=size)).collect()
        assert sorted((r.path.rsplit("/", 1)[1], *tuple(r)[1:]) for r in got) == sorted(want)


def test_cut_token_is_an_error(spark, tmp_path):
    (tmp_path / "x.bin").write_bytes(b"123")
    with pytest.raises(Exception, match="ends within a token"):
        scan_separators(spark, str(tmp_path), 1).collect()
