from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm.packing import WordTokens, hilbert_index, pack

TEXTS = ["J̌ J\u030c A\u0301B", "A.'s b's “x”…. é. İ Σας ΟΔΟΣ don't. I'M x'\n12a3 \x0b tab\ttab éa", "", "\n \n",
         "日本語。 mixed-Word_1", "the cat sat " * 2000, "ÀÉ ñandú's naïve", "a<|endoftext|>b"]


@pytest.mark.parametrize("sides,bits", [(2, 3), (3, 2), (4, 2)])
def test_hilbert_neighbours_touch(sides, bits):
    cells = np.array(list(product(range(1 << bits), repeat=sides)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    tokens, offsets = WordTokens(tokenizer)(pa.array([*TEXTS, None]))
    for i, text in enumerate([*TEXTS, ""]):
        wanted = [*whole.encode(text, add_special_tokens=False).ids, 1]
        assert tokens[offsets[i]:offsets[i + 1]].tolist() == wanted


def test_pieces_hold_every_id_once_in_full_sequences(documents, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    texts = [*TEXTS, None, *[f"document {i} " * i for i in range(40)]]
    rows = pack(documents(*texts), tokenizer, 64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        ids = []
        for start, length, part in sorted(pieces[i]):
            assert (start, length) == (len(ids), len(part))
            ids += part
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    ends = {}
    for number, parts in sequences.items():
        ends[number] = 0
        for offset, length in sorted(parts):
            assert offset == ends[number]
            ends[number] += length
    assert all(ends[n] == 64 for n in range(len(ends) - 1)) and 0 < ends[len(ends) - 1] <= 64


def test_like_documents_are_neighbours(documents, tokenizer):
    topics = ["ships and harbours at sea", "bread flour yeast oven", "violin cello concert hall"]
    rows = pack(documents(*[topics[i % 3] + f" {i}" for i in range(90)]), tokenizer, 4096).collect()
    order = [r.doc_id % 3 for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset))]
    assert sum(a != b for a, b in zip(order, order[1:])) < 30


def test_empty_and_repeated_rows(documents, tokenizer):
    assert pack(documents("a").limit(0), tokenizer).collect() == []
    assert len(pack(documents((1, "a"), (1, "a")), tokenizer).collect()) == 2
