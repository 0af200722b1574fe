"""Pack tokenised documents into sequences of a fixed length by minimum bin slack.

Documents are cut into pieces of at most one sequence. Which pieces share a sequence
depends on their lengths alone, so packing works on the number of pieces of each
length: a table no longer than a sequence, however many documents there are. For one
sequence at a time, the longest piece left is taken, and subset sums over the lengths
left, held as the bits of one integer, give the fullest way to fill the rest. That
combination is used as often as the pieces last. Spark then numbers the pieces of each
length and looks up every piece's place by its number.
"""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import islice
from threading import Timer
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelrev.llm.storage import number_rows, stored

END_OF_TEXT = b"\0\0\0\0"
KNOWN_WORDS = 500_000
PIECES = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "ids_crc32")]))
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words, one after the other, so the ids
    of each word are kept and a text is mostly looked up. Ids are 4 bytes each, little-endian.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        """Keep the ids of new words; plain letters are encoded together and taken apart at word ends."""
        known, letters, edged, others = self.known, set(), [], []
        for word in words:
            core = word if word.isalpha() else word.strip(PUNCTUATION)
            if not (core.isalpha() or core.decode().isalpha()):
                others.append(word)
                continue
            if core not in known:
                letters.add(core)
            if len(core) < len(word):
                edged.append((word, core))
        ids = self._ids(b" ".join(letters).decode())
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(letters):
            data = ids.tobytes()
            known.update((word, data[a:b]) for word, a, b in zip(letters, [0, *ends], ends, strict=False))
        else:
            others.extend(letters)
        for word in others:
            known[word] = self._ids(word.decode()).tobytes()
        for word, core in edged:
            head, _, tail = word.partition(core)
            for part in (head, tail):
                if part not in known:
                    known[part] = self._ids(part.decode()).tobytes()
            known[word] = known[head] + known[core] + known[tail]

    def encode(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        if b"<|" in data:  # may name a special token, which is only one as written
            return self._ids(text).tobytes()
        words = data.lower().split()
        if len(self.known) > KNOWN_WORDS:
            # Frequent words come up early, so the words learnt first are the ones to keep.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 4))
        new = set(words).difference(self.known)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


_forgetting: list[Timer] = []


def forget_when_idle(seconds: float = 5.0) -> None:
    """Drop the known words some time after the last call, as a Python worker outlives the stage that needs them."""
    while _forgetting:
        _forgetting.pop().cancel()
    timer = Timer(seconds, word_tokenizer.cache_clear)
    timer.daemon = True
    timer.start()
    _forgetting.append(timer)


def token_pieces(text: Column, tokenizer: str, capacity: int) -> Column:
    """A text's pieces: ``array<struct<start, length, ids_crc32>>``, in tokens.

    The text's ids are followed by id 0, so a null or empty text is one piece of one token.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    # Arrow hands over texts one at a time, so a batch is not held as Python strings, too.
    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        own, out = word_tokenizer(definition), []
        for text in texts:
            ids = own.encode(text.as_py() or "") + END_OF_TEXT
            cuts = range(0, len(ids), 4 * capacity)
            out.append([{"start": at // 4, "length": len(part := ids[at:at + 4 * capacity]) // 4,
                         "ids_crc32": zlib.crc32(part)} for at in cuts])
        forget_when_idle()
        return pa.array(out, PIECES)

    return pieces(text)


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, with as few pieces as a greedy order gives."""
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n, left in counts.items() if left and n <= room), reverse=True):
        copies, chunk = min(counts[length], room // length), 1
        while copies:
            chunk = min(chunk, copies)
            steps.append((length, chunk, reach))
            reach |= reach << length * chunk & mask
            copies -= chunk
            chunk *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, chunk, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + chunk
            total -= length * chunk
    return used


class Places(NamedTuple):
    """For each length, runs of piece numbers that are placed alike, sorted by length and number."""

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray     # pieces of this length in one sequence
    sequence: np.ndarray   # the run's first sequence
    offset: np.ndarray     # of the first copy in its sequence; copies follow each other


def plan_sequences(counts: dict[int, int], capacity: int) -> Places:
    """Where the pieces of each length go, given how many there are of each."""
    left, done, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            used = fullest_fill(left, capacity - longest)
            left[longest] += 1
            used[longest] = used.get(longest, 0) + 1
            times, offset = min(left[n] // k for n, k in used.items()), 0
            for length, copies in used.items():
                rows.append((length, done[length], copies, sequence, offset))
                left[length] -= times * copies
                done[length] += times * copies
                offset += length * copies
            sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Places(*table.T)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence it goes to and its offset there.

    Columns: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``. Every row of ``docs`` is packed, repeated rows and null keys included; a null
    text is empty. Only documents longer than ``capacity`` tokens are cut. ``tokenizer`` is a
    definition file whose words end with ``</w>`` (default: ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names).
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(
        docs.select(F.col(key), F.posexplode(token_pieces(F.col(text), tokenizer, capacity)).alias("piece", "_p"))
        .select(key, "piece", "_p.*"), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = plan_sequences(counts, capacity)

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, rank = length.to_numpy(), number.to_numpy()
        # Runs are sorted by length and first number: find each piece's length, then its run.
        run = np.searchsorted(places.length * 2.0 ** 40 + places.first, n * 2.0 ** 40 + rank, "right") - 1
        rank = rank - places.first[run]
        copies = places.copies[run]
        return pd.DataFrame({"sequence_id": places.sequence[run] + rank // copies,
                             "offset": places.offset[run] + rank % copies * n})

    numbered = number_rows(pieces, ["length"], [key, "piece", "ids_crc32"], "_number")
    return (numbered.withColumn("_place", placed(F.col("length"), F.col("_number")))
            .select(*pieces.columns, "_place.*"))
