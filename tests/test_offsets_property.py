"""Offsets and line numbers equal a brute-force scan for any content and split size."""

from __future__ import annotations

import os
import re
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from linework.sources import lines
from tests.conftest import write_bytes

PIECES = st.sampled_from(["a", "b c", "é", "日本", "\t", " ", "\x0b", "\r", "\n", "\r\n", "\n\n", "x" * 17])


def brute_force(data: bytes):
    out, pos = [], 0
    for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|$)", data):
        if m.start() == len(data) and m.group(0) == b"":
            break
        out.append((pos, m.group(1).decode()))
        pos = m.end()
    return [(off, no, text) for no, (off, text) in enumerate(out)]


@settings(max_examples=12, deadline=None)
@given(
    files=st.lists(st.lists(PIECES, max_size=40).map("".join), min_size=1, max_size=4),
    split=st.sampled_from([3, 7, 16, 64, None]),
)
def test_positions_match_brute_force(spark, tmp_path_factory, files, split):
    root = str(tmp_path_factory.mktemp("offsets")) + "/" + uuid.uuid4().hex
    expected = []
    for i, text in enumerate(files):
        data = text.encode()
        write_bytes(os.path.join(root, f"f{i}.txt"), data)
        expected += [(f"/f{i}.txt", off, no, line) for off, no, line in brute_force(data)]
    with lines.split_size(spark, split, 0 if split else None):
        got = [tuple(r) for r in lines.read_positioned_lines(spark, root).collect()]
    assert sorted(got) == sorted(expected)
