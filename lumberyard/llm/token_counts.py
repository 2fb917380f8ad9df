"""Exact token counts from a compiled finite-state tokenizer.

A byte-level BPE tokenizer is compiled into two deterministic transducers:

* The *splitter* reads character classes and marks where a pre-token begins.  It has
  a dozen states, so a chunk of text can be summarised as a map from entry state to
  exit state.  Chunks are mapped independently, the maps are composed with a parallel
  prefix scan, and each chunk then runs once more from its true entry state.
* The *counter* reads the bytes of a pre-token.  Each transition is annotated with
  the number of tokens by which the tokenization grows; their sum is the token count.
  A state remembers every position from which a vocabulary token may still be
  spelled, with the token that ended there.  States are compiled when first reached.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table

LETTER, NUMBER, SPACE, OTHER_SPACE, OTHER, APOSTROPHE, SINGLE, R, V, L, E, END = range(12)
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, AFTER_OTHER_SPACE, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, SUFFIX = range(11)
HERE, BEFORE_LAST = 1, 2
CHUNK = 64
BLOCK_CHARS = 2_000_000
MAX_CACHED = 400_000


def _letter_state(symbol: int) -> int:
    return {NUMBER: IN_NUMBERS, OTHER: IN_OTHER}.get(symbol, IN_LETTERS)


def _split_step(state: int, symbol: int) -> tuple[int, int]:
    """Next state of the splitter, and which boundaries the symbol settles: before
    itself (``HERE``), before the character preceding it (``BEFORE_LAST``)."""
    if symbol == END:
        return START, HERE | (BEFORE_LAST if state in (QUOTE_R, QUOTE_V, QUOTE_L) else 0)
    if symbol in (SPACE, OTHER_SPACE):
        settled = BEFORE_LAST if state in (QUOTE_R, QUOTE_V, QUOTE_L) else 0
        if state not in (AFTER_SPACE, AFTER_OTHER_SPACE):
            settled |= HERE
        return (AFTER_SPACE if symbol == SPACE else AFTER_OTHER_SPACE), settled
    if state in (AFTER_SPACE, AFTER_OTHER_SPACE):
        # The last blank of a run stands apart; a plain space joins what follows it.
        if state == AFTER_SPACE:
            return (IN_OTHER if symbol == APOSTROPHE else _letter_state(symbol)), BEFORE_LAST
        return (QUOTE if symbol == APOSTROPHE else _letter_state(symbol)), BEFORE_LAST | HERE
    if state == QUOTE:
        if symbol == SINGLE:
            return SUFFIX, 0
        if symbol in (R, V, L):
            return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[symbol], 0
        if symbol in (OTHER, APOSTROPHE):
            return IN_OTHER, 0
        return _letter_state(symbol), HERE
    if state in (QUOTE_R, QUOTE_V, QUOTE_L):
        if symbol == (L if state == QUOTE_L else E):
            return SUFFIX, 0
        state, settled = IN_LETTERS, BEFORE_LAST
    else:
        settled = 0
    if symbol == APOSTROPHE:
        return (IN_OTHER, settled) if state == IN_OTHER else (QUOTE, settled | HERE)
    following = _letter_state(symbol)
    return following, settled | (0 if following == state else HERE)


def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            classes[code] = LETTER
        elif kind == "N":
            classes[code] = NUMBER
        elif kind == "Z":
            classes[code] = OTHER_SPACE
    classes[[*range(9, 14), 0x85]] = OTHER_SPACE
    for char, symbol in ((" ", SPACE), ("'", APOSTROPHE), ("r", R), ("v", V), ("l", L), ("e", E),
                         ("s", SINGLE), ("t", SINGLE), ("m", SINGLE), ("d", SINGLE)):
        classes[ord(char)] = symbol
    return classes


class Splitter:
    """Marks the pre-tokens of many texts at once."""

    def __init__(self) -> None:
        steps = [[_split_step(state, symbol) for symbol in range(END + 1)] for state in range(SUFFIX + 1)]
        self.next = np.array([[s for s, _ in row] for row in steps], np.uint8).ravel()
        self.settled = np.array([[b for _, b in row] for row in steps], np.uint8).ravel()
        self.classes = _character_classes()

    def starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions at which a pre-token begins; ``symbols`` must end with ``END``."""
        width = END + 1
        chunks = -(-len(symbols) // CHUNK)
        table = np.full(chunks * CHUNK, END, np.uint8)
        table[:len(symbols)] = symbols
        table = np.ascontiguousarray(table.reshape(chunks, CHUNK).T)
        maps = np.tile(np.arange(SUFFIX + 1, dtype=np.uint8)[:, None], (1, chunks))
        for column in table:
            maps = self.next[maps * np.uint8(width) + column]
            if len(maps) > 1 and (maps == maps[0]).all():
                maps = maps[:1]  # every entry state has led to the same one
        maps = np.broadcast_to(maps, (SUFFIX + 1, chunks)).copy()
        step = 1
        while step < chunks:  # maps[:, i] becomes the map of all chunks up to i
            maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step], axis=0)
            step *= 2
        state = np.concatenate([[np.uint8(START)], maps[START, :-1]])
        settled = np.empty((CHUNK, chunks), np.uint8)
        for i, column in enumerate(table):
            edge = state * np.uint8(width) + column
            settled[i] = self.settled[edge]
            state = self.next[edge]
        settled = settled.T.ravel()[:len(symbols)]
        begins = (settled & HERE).astype(bool)
        begins[:-1] |= (settled[1:] & BEFORE_LAST).astype(bool)
        return np.flatnonzero(begins)


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: printable Latin-1
    bytes stand for themselves, the others take the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Counter:
    """Counts the tokens of a pre-token with transitions compiled on first use."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        letters = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        spelling = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if all(c in letters for c in t)}
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.halves = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b])
                       for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.token = {spelled: i for i, spelled in spelling.items() if len(spelled) == 1 or i in self.halves}
        self.ends = [{i: self.edge_chain(i, side) for i in self.token.values()} for side in (0, 1)]
        self.longer = {spelled[:n] for spelled in self.token for n in range(len(spelled))}
        self.forget()

    def forget(self) -> None:
        """Drop what was compiled, to bound memory; it is compiled again when needed."""
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.edges: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self._number(((-1, b"", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def edge_chain(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of ``token`` while it was merged, from its
        single byte up, each with the rank of the merge that consumed it."""
        chain, above = [], len(self.rank)
        while True:
            chain.append((token, above))
            if token not in self.halves:
                return chain[::-1]
            above, *halves = self.halves[token]
            token = halves[side]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before``: no merge joins them on the way.

        Replays the merges at the two facing ends in rank order.  A pair that spans
        the gap merges if its rank comes before what consumes either end; of equal
        ranks, the leftmost pair merges first."""
        if before < 0:
            return True
        known = self.pairs.get((before, token))
        if known is not None:
            return known
        left, right = self.ends[1][before], self.ends[0][token]
        i = j = 0
        known, never = True, len(self.rank)
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            joined = self.rank.get((a, b), never)
            if joined < a_until and joined <= b_until and joined < never:
                known = False
                break
            if a_until == b_until == never:
                break
            if a_until <= b_until:
                i += 1
            else:
                j += 1
        self.pairs[before, token] = known
        return known

    def compile(self, number: int, byte: int) -> tuple[int, int]:
        """The transition from a state on a byte: next state and tokens gained."""
        open_, last = [], None
        for before, prefix, since in self.states[number]:
            spelled = prefix + bytes([byte])
            token = self.token.get(spelled)
            if last is None and token is not None and self.follows(before, token):
                last, gained = token, 1 - since
            if spelled in self.longer:
                open_.append((before, spelled, since))
        state = (*((before, spelled, since + gained) for before, spelled, since in open_), (last, b"", 0))
        self.edges[number << 8 | byte] = edge = self._number(state), gained
        return edge

    def count(self, pretoken: bytes) -> int:
        state = total = 0
        for byte in pretoken:
            edge = self.edges.get(state << 8 | byte)
            state, gained = edge if edge is not None else self.compile(state, byte)
            total += gained
        return total


class TokenCounter(dict):
    """Token counts of whole texts; as a mapping, remembers counts of pre-tokens."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.counter = Counter(spec["model"]["vocab"], spec["model"]["merges"])
        self.splitter = Splitter()
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
            self.counter.forget()
        count = self.counter.count(pretoken.encode("utf-8", "replace"))
        if len(pretoken) <= 64:
            self[pretoken] = count
        return count

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text.  Strings of added tokens inside a text count as one token."""
        parts, owner = [], []
        extra = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.added.split(text) if self.added else [text]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        joined = "\0".join(parts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.splitter.classes[codes]
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        symbols[ends] = END
        starts = self.splitter.starts(symbols)
        edges = [*starts.tolist(), len(joined)]
        known = self.__getitem__
        counts = np.fromiter((known(joined[a:b]) for a, b in zip(edges, edges[1:])), np.int64, len(starts))
        counts[symbols[starts] == END] = 0
        upto = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, ends)]
        np.add.at(extra, owner, np.diff(upto, prepend=0))
        return extra


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def blocks(texts: list[str], most: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most`` characters, so that memory does not
    follow the number of long texts in a batch."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``into``.

    ``tokenizer`` is a file in ``tokenizer_dir`` (by default ``$TOKENIZER_DIR`` of the
    process that counts).  A null or empty text has 0 tokens.  A column already named
    ``into`` is replaced; all other columns and repeated rows stay as they are."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            found = [counter.count_texts(block) for block in blocks(texts)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0, np.int64))

    return docs.withColumn(into, count(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of
    1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (with_token_counts(docs, "byte_bpe_50k.json")
            .select("doc_id",
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit")))
