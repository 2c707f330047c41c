import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadrisk.llm import open_windows

ODD = [None, "", " ", "a", "Tab\tand\nline  breaks\r\n ", "É́ é ́x ΣΑΣ İ", "nul \x00 a\x00b\x00",
       "don't we'll 12345 !?... 漢字かな 🙂🙂", "x" * 5000, "many words here " * 1500,
       "end <|endoftext|> of text", "\n" * 3000 + "x", "½ ² ⅷ ٣"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], open_windows.VOCABULARY)


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("most_open, parts, group_pieces", [(1, 1, 9), (4, 3, 9), (64, 2, 100_000)])
def test_sequences_give_back_every_document(documents, vocabulary, whole, most_open, parts, group_pieces):
    texts = ODD + ["same text"] * 40
    docs = documents(texts).selectExpr("*", "1 as start", "2 as sequence_id", "true as open").repartition(parts)
    pieces = open_windows.fill_sequences(docs, vocabulary, tokens=64, most_open=most_open)
    rows = open_windows.merge_open(pieces, tokens=64, group_pieces=group_pieces).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and 4 * r.length == len(r.token_ids)
        assert r.doc_tokens == len(whole(texts[r.doc_id]))
        ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert [ids[k] for k in range(len(texts))] == [whole(text) for text in texts]
    filled = []
    for place in places.values():
        assert [offset for offset, _ in sorted(place)] == np.cumsum(
            [0] + [length for _, length in sorted(place)])[:-1].tolist()
        filled.append(sum(length for _, length in place))
    groups = 8 if group_pieces == 9 else 1
    assert max(filled) == 64 and sum(size < 64 for size in filled) <= groups + most_open * parts // 9


def test_pieces_go_where_they_fit_best():
    rng = random.Random(4)
    sequences, room, made = open_windows.OpenSequences(100, 5), {}, 0
    for _ in range(3000):
        left = length = min(250, 1 + int(rng.expovariate(1 / 40)))
        for start, size, sequence, offset in sequences.place(length):
            assert start == length - left
            fitting = [gap for gap in room.values() if gap >= left]
            if left >= 100 or not fitting and len(room) < 5:
                assert sequence not in room and offset == 0 and size == min(left, 100)
                made += 1
            else:
                assert 100 - offset == room[sequence] == min(fitting or room.values())
            left -= size
            room[sequence] = 100 - offset - size
            room = {k: gap for k, gap in room.items() if gap}
        assert left == 0 and len(room) <= 5
    assert made > 1000


def test_nulls_repeats_and_no_documents(documents, vocabulary):
    twice = documents(["some words here"] * 2).selectExpr("cast(null as long) as doc_id", "text")
    rows = open_windows.pack_documents(twice, vocabulary).collect()
    assert [r.doc_id for r in rows] == [None, None] and len({r.sequence_id for r in rows}) == 1
    assert not open_windows.pack_documents(documents([]), vocabulary).collect()
