from __future__ import annotations

import io
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from carepath.llm.packing import BestFit, pack_documents
from carepath.llm.token_files import TokenFile, read_token_files, write_file, write_token_files
from carepath.llm.tokens import TextEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
SCHEMA = "length int, text string, doc_id long, start string"
#: Made-up texts with what a tokenizer may treat specially.
TEXTS = [None, "", " ", "It's a TEST, isn't it?!!", "Straße ÉTÉ naïve", "é ́x a b\x1cc", "ΣΑΣ ΣΑΣ.", "1234 a1b2",
         "x<|endoftext|>y <|startoftext|>", "a\r\n\tb\n\nc", "word " * 5000, "tail & end" * 300, "same", "same"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(WORDS)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    path = os.path.join(FOLDER, name)
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, TextEncoder(path).encode(TEXTS), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_only_short_words_are_kept():
    encoder = TextEncoder(WORDS)
    list(encoder.encode(["short " + "一" * 5000, "x" * 3000 + "."]))
    assert "short" in encoder.kept and max(map(len, [*encoder.kept, *encoder.runs])) < 100


def test_file_round_trip_and_damage():
    docs = [(-5, np.arange(10)), (3, np.array([], int)), (9, np.full(100_000, 49_000))]
    out = io.BytesIO()
    assert write_file(out, docs) == (3, 100_010)
    file = TokenFile(io.BytesIO(out.getvalue()))
    assert [file.document(i).tolist() for i, _ in docs] == [ids.tolist() for _, ids in docs]
    with pytest.raises(KeyError):
        file.document(4)
    whole = zstandard.ZstdDecompressor().stream_reader(out.getvalue(), read_across_frames=True).read()
    assert whole.startswith(np.arange(10, dtype="<u4").tobytes())
    bad = bytearray(out.getvalue())
    bad[14] ^= 1  # made-up damage in the first frame
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(io.BytesIO(bytes(bad))).ids(0)


def made_up_docs(spark):
    ids = [40 - 3 * i for i in range(len(TEXTS))]
    rows = [(1, t, i, "x") for t, i in zip(TEXTS, ids, strict=True)]
    return ids, spark.createDataFrame([*rows, (1, "no id", None, "x")], SCHEMA).repartition(3)


def test_token_files_hold_every_document_in_order(spark, plain_ids):
    ids, docs = made_up_docs(spark)
    files = write_token_files(spark, docs, WORDS, end_id=2)
    rows = {r.doc_id: r for r in read_token_files(files).collect()}
    start = 0
    for doc_id, want in sorted(zip(ids, plain_ids, strict=True)):
        want = np.array([*want, 2], "<u4")
        assert tuple(rows.pop(doc_id)) == (doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert not rows
    assert read_token_files(write_token_files(spark, docs.limit(0), WORDS, end_id=2)).collect() == []


def test_packing_places_every_piece_without_gaps(spark, plain_ids):
    ids, docs = made_up_docs(spark)
    rows = pack_documents(docs, WORDS, end_id=0, size=64).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, want in zip(ids, plain_ids, strict=True):
        want = np.array([*want, 0], "<u4")
        cuts = [want[i : i + 64] for i in range(0, len(want), 64)]
        assert sorted(pieces[doc_id]) == [(k, 64 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)]
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(docs.limit(0), WORDS).collect() == []


def test_best_fit_prefers_the_fullest_and_closes_it_first():
    fit = BestFit(10, most=2)
    assert [fit.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [fit.place(n) for n in (6, 7, 8, 2, 4)] == [(2, 0), (3, 0), (4, 0), (4, 8), (2, 6)]  # 3 was closed
