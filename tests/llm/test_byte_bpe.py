import random

import pyarrow as pa
import pytest
import tiktoken

from salesmart.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "  a  b\n\n c \t", "a'sB 'll'x", "½²３ x̀é", "\x1c\x1d a\x85b  ​\x00 ", "👩‍👩‍👧 𝔘", " " * 500 + "a" * 3000, "x" * 200 + "é"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks()


def test_same_ids_as_the_public_library(ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(4)
    texts = ODD + ["".join(pick.choice("etaoin shrdlu\n éß7'") for _ in range(2000)) for _ in range(20)]
    ids, ends = byte_bpe.BytePairs(ranks).encode(texts)
    starts = [0, *ends[:-1]]
    assert [ids[a:b].tolist() for a, b in zip(starts, ends)] == [library.encode_ordinary(t or "") for t in texts]


def test_round_trip_with_clashing_column(docs, ranks):
    table = docs([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    rows = byte_bpe.with_decoded(byte_bpe.with_tokens(table, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in enumerate(ODD)}


def test_ids_and_bytes_leave_a_worker_in_pieces(ranks):
    texts = ["some words " * 60_000, None, "", "other words " * 60_000, *["short"] * 1200]
    coded = list(byte_bpe.BytePairs(ranks).encode_batches([pa.array(texts)]))
    assert len(coded) == 2 and sum(map(len, coded)) == len(texts)
    pieces = [piece for piece, _ in sorted(ranks.items(), key=lambda r: r[1])]
    decoded = list(byte_bpe.decode_batches(pieces, [pa.concat_arrays(coded)]))
    assert len(decoded) == 3 and pa.concat_arrays(decoded).to_pylist() == [(t or "").encode() for t in texts]
