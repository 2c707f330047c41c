import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadrisk.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


ODD = [None, "", " ", "a", "Tab\tand\nline  breaks\r\n", "É́ é ́x ΣΑΣ İ", "nul \x00 a\x00b\x00",
       "don't we'll 12345 !?... 漢字かな 🙂🙂", "x" * 5000, "many words here " * 1500]


def test_ids_equal_those_of_whole_texts(vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    for cached in (1_000_000, 3):
        own = packing.WordTokenizer(vocabulary, cached)
        for text in ODD[1:] * 2:
            assert (np.frombuffer(own.encode(text), "<u4").tolist()
                    == whole.encode(text, add_special_tokens=False).ids)


def test_ids_of_random_words(vocabulary):
    rng = random.Random(6)
    letters = ["abcdefghijklmnopqrstuvwxyz", "etaoinshrdlu" * 3 + "ETAOIN", "aeiouéèüößñÇĞİſǅ", "'srtvemld .,!?$<|>\n",
               "".join(map(chr, range(1, 0x260)))]
    words = ["".join(rng.choices(rng.choice(letters), k=rng.randrange(1, 20))) for _ in range(60_000)]
    words += list(map(chr, range(1, 0x400))) + ["<|endoftext|>", "a<|startoftext|>b"]
    whole, own = Tokenizer.from_file(vocabulary), packing.WordTokenizer(vocabulary)
    for word, found in zip(words, whole.encode_batch_fast(words, add_special_tokens=False)):
        assert np.frombuffer(own.encode(word), "<u4").tolist() == found.ids, word


@pytest.mark.parametrize("group_pieces", [4, 50_000])
def test_sequences_give_back_every_document(documents, vocabulary, group_pieces):
    docs = documents(ODD + ["same text"] * 5).selectExpr("*", "1 as piece", "2 as sequence_id")
    pieces = packing.tokenize_documents(docs, vocabulary, tokens=64)
    rows = packing.pack_pieces(pieces, tokens=64, group_pieces=group_pieces).collect()
    texts, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == r.length and r.start == 64 * r.piece
        texts[r.doc_id][r.piece] = ids
        places[r.sequence_id].append((r.offset, r.length))
    whole = Tokenizer.from_file(vocabulary)
    for k, text in enumerate(ODD + ["same text"] * 5):
        ids = np.concatenate([texts[k][p] for p in range(len(texts[k]))]).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents(documents, vocabulary):
    assert not packing.pack_pieces(packing.tokenize_documents(documents([]), vocabulary)).collect()


def test_sum_of_squares_rule_and_fill():
    rng = random.Random(3)
    lengths = np.array([min(100, 1 + int(rng.expovariate(1 / 30))) for _ in range(3000)])
    sequence, offset = packing.sum_of_squares(lengths, 100)
    room = defaultdict(lambda: 100)
    for length, at, start in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        squares = {}
        for g in {*(v for v in room.values() if v >= length), 100}:
            counts = defaultdict(int)
            for v in room.values():
                counts[v] += 1
            if g < 100:
                counts[g] -= 1
            counts[g - length] += 1
            squares[g] = sum(c * c for v, c in counts.items() if 0 < v < 100)
        assert squares[room[at]] == min(squares.values())
        assert start == 100 - room[at]
        room[at] -= length
    order = packing._order(lengths, np.arange(len(lengths)))
    used = packing.sum_of_squares(lengths[order], 100)[0].max() + 1
    assert used <= 1.01 * -(-lengths.sum() // 100) + 1
