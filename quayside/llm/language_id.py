"""Identify languages by cross-parsing against labelled text.

To cross-parse a text with a language, it is read from left to right and cut into the longest
phrases that occur somewhere in that language's labelled text. The fewer phrases it takes, the
closer the text is to the language: phrases times the logarithm of the labelled length, per
letter read, estimates the cross-entropy. The language with the lowest estimate wins.

The phrases are found with a suffix automaton per language, flattened to a table of moves by the
common letters and a sorted list of moves by all others, so that large scripts fit. All texts of
a block are read side by side: one numpy step moves every text on by one letter.
"""

from __future__ import annotations

import math
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.utf8 import map_blocks
from quayside.session import share_package

# The labelled sample: documents per language, and characters from the middle of each.
SAMPLE_DOCUMENTS = 96
SAMPLE_CHARACTERS = 400

# So many of the commonest letters have a column in the tables of moves; the moves by others are
# looked up in a list.
ALPHABET = 48

# Texts are read in stretches of this many letters, side by side; a phrase ends with one.
STRETCH = 2048

# A step costs the same for one stretch as for hundreds, so many are read together.
BLOCK_BYTES = 1 << 20

UNKNOWN = "und"

# A language without a second labelled text to compare with is known by phrases of this many
# letters: more than random letters have.
LEAST_PHRASE = 1.6

# Texts below this length are too short to tell that they are in no learned language.
FOREIGN_CHARACTERS = 40

# Passages of this many characters may each be in another language.
PASSAGE = 100


LETTER, MARK = 1, 2


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters as code points, with one blank (0) for all between two words, and
    where each text begins."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
    end = points == 0
    kind = _kinds()[points]
    # A mark belongs to the letter before it; on anything else, such as an emoji, it is none.
    base = np.maximum.accumulate(np.where(kind == MARK, 0, np.arange(len(points))))
    letter = (kind == LETTER) | (kind == MARK) & (kind[base] == LETTER)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    borders = np.concatenate([[0], np.flatnonzero(end) + 1])
    counts = np.concatenate([[0], np.cumsum(kept)])[borders]
    return np.where(letter, points, 0)[kept], counts


@cache
def _kinds() -> np.ndarray:
    """For every code point, whether it is a letter, a combining mark or neither."""
    kinds = {"L": LETTER, "M": MARK}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)),
                       np.uint8, count=0x110000)


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Moves of the smallest automaton that reads exactly the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:  # the target also ends longer substrings: split it
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


class LanguageModel:
    """Parsers for a set of languages, learned from labelled texts."""

    def __init__(self, labelled: dict[str, list[str]]):
        self.languages = sorted(labelled)
        read = {name: _letters(labelled[name])[0] for name in self.languages}
        points, counts = np.unique(np.concatenate([*read.values(), [0]]), return_counts=True)
        common = points[np.argsort(-counts, kind="stable")]
        # Symbol 1 stands for all letters that no labelled text has.
        self.symbols = {int(p): i for i, p in enumerate(common[common > 0], 2)} | {0: 0}
        self.width = min(len(self.symbols), ALPHABET) + 1
        self.tables, self.rare_moves = [], []
        for name in self.languages:
            table, rare = self._moves(read[name])
            self.tables.append(table)
            self.rare_moves.append(rare)
        self.bits = np.array([math.log2(max(len(read[n]), 2)) for n in self.languages])

    def symbol_table(self) -> np.ndarray:
        table = np.ones(0x110000, np.int32)
        table[list(self.symbols)] = list(self.symbols.values())
        return table

    def _moves(self, letters: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Moves by state and symbol: the row of the next state, or its complement if a new phrase
        begins with the symbol. Moves by symbols without a column are listed apart, as sorted keys
        (see ``_rare_key``) and rows.

        The last state follows a symbol that no phrase contains: whatever is read next begins a
        phrase."""
        moves = suffix_automaton(self.symbol_table()[letters].tolist())
        table = np.full((len(moves) + 1, self.width), -1, np.int64)
        rare = []
        for state, row in enumerate(moves):
            for symbol, target in row.items():
                if symbol < self.width:
                    table[state, symbol] = target
                else:
                    rare.append((self._rare_key(state * self.width, symbol), target * self.width))
        first = np.where(table[0] >= 0, table[0], len(moves))
        table = np.where(table >= 0, table * self.width, ~(first * self.width))
        keys, rows = np.array(sorted(rare), np.int64).reshape(-1, 2).T.copy()
        return table.astype(np.int32).reshape(-1), (keys, rows.astype(np.int32))

    def _rare_key(self, state, symbol):
        return state * (len(self.symbols) + 1) + symbol

    def _move_rarely(self, language: int, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """What the table of moves would hold for symbols without a column."""
        keys, rows = self.rare_moves[language]
        dead = len(self.tables[language]) - self.width

        def find(state: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
            key = self._rare_key(state, symbol)
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            return keys[place] == key, rows[place]

        if not len(keys):
            return np.full(len(state), ~dead, np.int32)
        (goes_on, move), (begins, first) = find(state.astype(np.int64)), find(0)
        return np.where(goes_on, move, ~np.where(begins, first, dead)).astype(np.int32)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and letters per text."""
        points, borders = _letters(texts)
        counts = np.diff(borders)
        pieces = -(-counts // STRETCH)
        row = np.repeat(np.arange(len(texts)), pieces)
        begin = borders[:-1][row] + STRETCH * (
            np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(borders[1:][row] - begin, STRETCH)
        order = np.argsort(-size, kind="stable")  # so that the open stretches are a prefix
        row, begin, size = row[order], begin[order], size[order]
        numbers = self.symbol_table()[points]
        has_column = numbers < self.width
        symbols = np.where(has_column, numbers, 1).astype(np.uint8)
        any_rare = not has_column.all()
        open_at = np.searchsorted(-size, -np.arange(STRETCH), side="left")
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        begun = np.zeros((len(self.languages), len(row)), np.int32)
        states = np.empty_like(begun)
        states[:] = np.array([len(t) - self.width for t in self.tables], np.int32)[:, None]
        for step in range(int(size.max(initial=0))):
            n = open_at[step]
            symbol = symbols[begin[:n] + step]
            rare = np.flatnonzero(~has_column[begin[:n] + step]) if any_rare else ()
            for i, (state, count, table) in enumerate(zip(states, begun, self.tables)):
                move = table[state[:n] + symbol]
                if len(rare):
                    move[rare] = self._move_rarely(i, state[rare], numbers[begin[rare] + step])
                new = move >> 31  # -1 where a phrase begins
                count[:n] -= new
                state[:n] = move ^ new
        for i, count in enumerate(begun):
            total[:, i] = np.bincount(row, count, minlength=len(texts))
        return total, counts

    def estimates(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """By text and language, the estimated bits per letter (infinite without any letter) and
        the mean letters of a phrase."""
        total, counts = self.phrases(texts)
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = np.where(counts[:, None] > 0, total * self.bits / counts[:, None], np.inf)
            return bits, counts[:, None] / total

    def are_known(self, texts: list[str], shortest: np.ndarray) -> np.ndarray:
        """Which texts have letters and phrases of at least the ``shortest`` mean length, given by
        language. Every passage is read in the language that suits it best, so texts that mix
        learned languages are known too."""
        passages = [text[i:i + PASSAGE] for text in texts for i in range(0, len(text) or 1, PASSAGE)]
        row = np.repeat(np.arange(len(texts)), [-(-(len(text) or 1) // PASSAGE) for text in texts])
        total, counts = self.phrases(passages)
        letters = np.bincount(row, counts, minlength=len(texts))
        needed = np.bincount(row, (total * shortest).min(axis=1), minlength=len(texts))
        short = np.array([len(text) < FOREIGN_CHARACTERS for text in texts], bool)
        return (letters > 0) & (short | (letters >= needed))


def shortest_phrases(labelled: dict[str, list[str]]) -> np.ndarray:
    """By language in order of name, the least mean length of phrases in a text of that language.

    Half of the labelled texts are parsed with what the other half teaches; as phrases grow with
    the logarithm of the text learned from, all of it would add one bit's share. The limit is
    half-way from single letters, which any text can be cut into, to the median of these texts.
    """
    texts = {name: sorted(set(labelled[name])) for name in sorted(labelled)}
    model = LanguageModel({name: known[::2] for name, known in texts.items()})
    limits = []
    for i, known in enumerate(texts.values()):
        total, counts = model.phrases(known[1::2] or [""])
        lengths = counts[counts > 0] / total[counts > 0, i]
        limits.append((1 + np.median(lengths) * (1 + 1 / model.bits[i])) / 2 if len(lengths)
                      else LEAST_PHRASE)
    return np.array(limits)


def labelled_sample(documents: DataFrame, documents_per_language: int = SAMPLE_DOCUMENTS,
                    characters: int = SAMPLE_CHARACTERS) -> dict[str, list[str]]:
    """By language, texts from a bounded sample of labelled documents (``doc_id``, ``text``,
    ``lang``).

    Takes the documents of each language whose hashed ids are lowest, and from each the given
    number of characters around its middle. Rows without text or label are left out.
    """
    known = documents.where("lang IS NOT NULL AND trim(text) != ''")
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").withColumn("place", F.row_number().over(lowest))
              .where(F.col("place") <= documents_per_language).select("doc_id").distinct())
    middle = F.greatest(F.lit(1), (F.length("text") - characters) / 2).cast("int")
    rows = (known.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select("lang", F.substring("text", middle, F.lit(characters)).alias("text"))
            .orderBy("lang", "text").collect())
    labelled: dict[str, list[str]] = {}
    for lang, text in rows:
        labelled.setdefault(lang, []).append(text)
    return labelled


def learn_languages(documents: DataFrame, documents_per_language: int = SAMPLE_DOCUMENTS,
                    characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Learn from a bounded sample of labelled documents, see ``labelled_sample``."""
    return LanguageModel(labelled_sample(documents, documents_per_language, characters))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``phrase`` to documents with a ``text`` column.

    ``lang_pred`` is the learned language with the lowest estimate, or ``und`` for a text that is
    null or has no letter. ``score`` is 1 less the share of the lowest in the second lowest
    estimate: 0 for a tie, near 1 for a clear case (1 if only one language is known). ``phrase``
    is the mean length of the phrases in that language, null for ``und``. Columns of these names
    are replaced; repeated rows are kept.
    """
    share_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("phrase", pa.float64())])

    def block(texts: pa.Array) -> pa.Array:
        model = sent.value
        bits, phrases = model.estimates([text or "" for text in texts.to_pylist()])
        phrases = np.column_stack([phrases, np.zeros(len(phrases))])
        bits = np.column_stack([bits, np.full((len(bits), 2), np.inf)])
        best = bits.argmin(axis=1)
        low, second = np.partition(bits, 1, axis=1)[:, :2].T
        known = np.isfinite(low)
        score = np.where(known, 1 - np.where(known, low, 0) / second, 0.0)
        names = [*model.languages, UNKNOWN]
        letters = phrases[np.arange(len(best)), np.where(known, best, -1)]
        return pa.StructArray.from_arrays([
            pa.array([names[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string()),
            pa.array(score), pa.array(letters, mask=~known)], fields=list(kind))

    @F.arrow_udf("lang_pred string, score double, phrase double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, block, kind, BLOCK_BYTES)

    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score", "phrase")]
    return (documents.select(*kept, predict("text").alias("_language"))
            .select(*kept, "_language.*"))


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text is in one or more of their labelled
    languages.

    Null texts and texts without letters go, and so do texts of ``FOREIGN_CHARACTERS`` and more
    whose phrases are clearly shorter than those of labelled texts. If no document is labelled,
    all stay.
    """
    labelled = labelled_sample(documents)
    if not labelled:
        return documents
    share_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(
        (LanguageModel(labelled), shortest_phrases(labelled)))

    def block(texts: pa.Array) -> pa.Array:
        model, shortest = sent.value
        return pa.array(model.are_known([text or "" for text in texts.to_pylist()], shortest))

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, block, pa.bool_(), BLOCK_BYTES)

    return documents.where(known("text"))
