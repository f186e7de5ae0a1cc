from __future__ import annotations

from quayside.llm.preference import format_preferences

SCHEMA = "pair_id bigint, side string, turn int, role string, text string, prompt string"


def _format(spark, *turns):
    rows = format_preferences(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)).collect()
    return {r.pair_id: r for r in rows}


def test_common_turns_become_the_prompt_and_answers_are_trained(spark):
    # A made-up chat with two answers to the second question.
    shared = [(0, "system", "Be brief."), (1, "user", "Hi"), (2, "assistant", "Hello"),
              (3, "user", "2+2?")]
    turns = [(1, side, *t) for side in ("chosen", "rejected") for t in shared]
    turns += [(1, "chosen", 4, "assistant", "4"), (1, "chosen", 5, "user", "Thanks"),
              (1, "chosen", 6, "assistant", "Bye"), (1, "rejected", 4, "assistant", "five")]
    row = _format(spark, *turns)[1]
    assert row.prompt == ("<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n"
                          "<|assistant|>\nHello<|end|>\n<|user|>\n2+2?<|end|>\n")
    assert row.prompt_turns == 4 and row.usable
    assert [row.chosen[s.start:s.end] for s in row.chosen_spans] == ["4<|end|>\n", "Bye<|end|>\n"]
    assert [row.rejected[s.start:s.end] for s in row.rejected_spans] == ["five<|end|>\n"]


def test_odd_pairs_are_returned_as_not_usable(spark):
    # Made-up pairs: a missing side, equal sides, one side longer, repeated and null turns.
    found = _format(
        spark, (1, "chosen", 0, "user", "a"),
        (2, "chosen", 0, "user", "a"), (2, "rejected", 0, "user", "a"),
        (3, "chosen", 0, "user", "a"), (3, "rejected", 0, "user", "a"),
        (3, "rejected", 1, "assistant", "b"), (3, "rejected", 1, "assistant", "b"),
        (4, "chosen", None, None, None), (4, "rejected", 0, "assistant", ""),
        (5, "other", 0, "user", "a"))
    assert sorted(found) == [1, 2, 3, 4]
    assert not any(r.usable for r in found.values())
    assert found[2].prompt_turns == 1 and found[2].chosen == found[2].rejected == ""
    assert found[3].rejected == "<|assistant|>\nb<|end|>\n"
    assert found[4].chosen == "<||>\n<|end|>\n"
    assert _format(spark) == {}


def test_long_conversation(spark):
    # A made-up chat of 3,000 turns that ends in two ways.
    turns = [(1, side, i, "user" if i % 2 == 0 else "assistant",
              side if i == 2999 else f"turn {i}")
             for i in range(3000) for side in ("chosen", "rejected")]
    row = _format(spark, *turns)[1]
    assert row.prompt_turns == 2999 and row.prompt.count("<|end|>") == 2999
    assert (row.chosen, row.usable) == ("<|assistant|>\nchosen<|end|>\n", True)
