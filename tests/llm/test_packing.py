import os
import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from speechlink.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.sampled_from([10, 17, 64]).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=80))))
def test_placement_is_best_fit_decreasing(case):
    capacity, lengths = case
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms[rooms.index(min(fitting))] -= n
        else:
            rooms.append(capacity - n)
    placed = {}
    for length, first, n, sequence, offset in packing.place_lengths({k: lengths.count(k) for k in set(lengths)}, capacity).tolist():
        for k in range(n):
            placed.setdefault(sequence + k, []).append((offset, length, first + k))
    ends = []
    for pieces in placed.values():
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        ends.append(capacity - at)
    assert sorted(ends) == sorted(rooms)
    assert len({(n, k) for pieces in placed.values() for _, n, k in pieces}) == len(lengths)


def test_tokens_equal_the_tokenizer_on_whole_texts():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(FILE)
    texts = ["a b  c", "<|endoftext|>x y<|endoftext|> z", "e \u0301 e\u0301 \u00a0x", "ΑΣ ΑΣ' Σ", "it's don't", "\x00a\x01 b", "", None, " \n\t", "x" * 3000]
    own = packing.WordTokens(open(FILE, encoding="utf-8").read())
    for text, ids in zip(texts, own.documents(pa.array(texts)), strict=True):
        assert ids.tolist() == [*model.encode(text or "", add_special_tokens=False).ids, packing.END]


def test_every_document_is_packed_whole(odd_docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(FILE)
    found = packing.pack_documents(odd_docs, FILE, capacity=500, keep_ids=True).toPandas()
    expected = sorted((-1 if r.doc_id is None else r.doc_id, *model.encode(r.text or "", add_special_tokens=False).ids, packing.END) for r in odd_docs.collect())
    whole = found[found.piece == 0]
    assert len(whole) == len(expected)
    assert found.length.sum() == sum(len(x) - 1 for x in expected)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in found.itertuples())
    one = found[found.doc_id == 35].sort_values("piece")
    assert np.concatenate(one.ids.tolist()).tolist() == list(next(x for x in expected if x[0] == 35)[1:])
    assert (one.length[:-1] == 500).all() and (one.start == 500 * one.piece).all()
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 500
    assert packing.pack_documents(odd_docs.limit(0), FILE).collect() == []


def test_random_unicode_tokenises_word_by_word():
    from tokenizers import Tokenizer

    rng, model = random.Random(1), Tokenizer.from_file(FILE)
    texts = ["".join(rng.choice("aZé\u0301 \n\u3042'9.!\u00a0\u2003İſ") for _ in range(60)) for _ in range(200)]
    own = packing.WordTokens(open(FILE, encoding="utf-8").read())
    assert [x.tolist()[:-1] for x in own.documents(pa.array(texts))] == [model.encode(t, add_special_tokens=False).ids for t in texts]
