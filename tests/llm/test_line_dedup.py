from __future__ import annotations

import random

from quayside.llm.line_dedup import remove_repeated_passages


def _plain(texts):
    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")]
        gone = set()
        for k in range(len(filled) - 2):
            window = tuple(lines[i] for i in filled[k:k + 3])
            gone |= set(filled[k:k + 3]) if window in seen else set()
            seen.add(window)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        result.append((doc_id, text if text is None else kept, len(gone)))
    return result


def test_later_occurrences_go(documents):
    rng = random.Random(6)
    lines = [f"line {i}" for i in range(12)] + ["", " \t", "é"]
    texts = [None, "", "\n\n", "a\nb", "a\nb", "same\n" * 30_000, "x\r\ny\r\nz\r\n"]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(200)]
    texts += ["p\nq\nr\ns"] * 100
    found = remove_repeated_passages(documents(*texts)).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in found) == _plain(texts)
    kept = {line for r in found for line in (r.text or "").split("\n")}
    assert {line for text in texts for line in (text or "").split("\n")} <= kept | {""}


def test_columns_and_empty_tables(documents):
    frame = documents("a\nb\nc", "a\nb\nc").withColumnRenamed("score", "removed_lines")
    found = remove_repeated_passages(frame)
    assert found.columns == ["doc_id", "text", "lang", "shard", "removed_lines"]
    assert sorted((r.text, r.removed_lines) for r in found.collect()) == [("", 3), ("a\nb\nc", 0)]
    assert remove_repeated_passages(frame.limit(0)).collect() == []


def test_texts_that_share_an_id_or_have_none_are_told_apart(documents):
    repeated, unique = "a\nb\nc\nown", "p\nq\nr\ns"
    frame = documents((None, "a\nb\nc"), (5, repeated), (5, unique), (None, unique + "\nt"),
                      (7, repeated), (7, repeated))
    found = remove_repeated_passages(frame).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [
        (0, "a\nb\nc"), (0, "p\nq\nr\ns\nt"), (5, ""), (5, "own"), (7, ""), (7, "")]
