"""Find passages of benchmark items in documents with suffix arrays over the documents.

Every run of documents is a shard with a suffix array of its own: the word
positions at which a passage of the benchmark could start, sorted by the words
that follow. Every suffix of every item is looked up in it by binary search, which
gives all places where the item's next ``window`` words occur. Places that follow
one another are joined, so each match is reported at its full length.

Positions followed by too few words of the benchmark's vocabulary cannot start a
match and are left out of the array; that is most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))
SUFFIXES_PER_ARRAY = 1_000_000
CHARS_PER_SHARD = 2_000_000

RESULT = ("struct<n_words:long,items:array<string>,hits:array<struct<start:long,end:long>>,"
          "matches:array<struct<item:string,item_word:long,word:long,words:long>>>")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Windows(NamedTuple):
    """The distinct windows of a set of items, as sorted keys, and where each comes from."""

    vocabulary: dict[bytes, int]
    low: np.ndarray      # a window's word numbers as a fixed-width byte string
    high: np.ndarray     # the same, past every continuation of a window that is shorter
    length: np.ndarray
    first: np.ndarray    # window w comes from places first[w] to first[w + 1]
    item: np.ndarray
    item_word: np.ndarray


@cache
def item_windows(items: tuple[tuple[str, str], ...], window: int) -> Windows:
    """All runs of ``window`` words of each item; an item with fewer words is one window."""
    vocabulary: dict[bytes, int] = {}
    places: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for number, (_, text) in enumerate(items):
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)]
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            places.setdefault(tuple(words[at:at + size]), []).append((number, at))
    keys = list(places)
    low = np.zeros((len(keys), window), ">u4")
    high = np.full((len(keys), window), 2 ** 32 - 1, ">u4")
    for row, key in enumerate(keys):
        low[row, :len(key)] = high[row, :len(key)] = key
    flat = np.array([p for key in keys for p in places[key]], np.int64).reshape(-1, 2)
    return Windows(vocabulary, _as_keys(low), _as_keys(high),
                   np.array([len(k) for k in keys], np.int64),
                   np.cumsum([0, *(len(places[k]) for k in keys)]), flat[:, 0], flat[:, 1])


def _as_keys(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words).view(f"S{4 * words.shape[1]}").ravel()


def _occurrences(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """All ``(position, window)`` at which a window occurs in ``words`` (0: not in the vocabulary)."""
    width = windows.low.dtype.itemsize // 4
    ends = np.append(np.flatnonzero(words == 0), len(words))
    room = ends[np.searchsorted(ends, np.arange(len(words)))] - np.arange(len(words))
    starts = np.flatnonzero(room >= windows.length.min())
    padded = np.append(words, np.zeros(width, words.dtype))
    found = []
    for at in range(0, len(starts), SUFFIXES_PER_ARRAY):
        part = starts[at:at + SUFFIXES_PER_ARRAY]
        suffixes = padded[part[:, None] + np.arange(width)]
        suffixes[np.arange(width) >= room[part][:, None]] = 0
        keys = _as_keys(suffixes.astype(">u4"))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        left = np.searchsorted(keys, windows.low, "left")
        count = np.searchsorted(keys, windows.high, "right") - left
        which = np.repeat(np.arange(len(count)), count)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + left[which]
        found.append((part[order[rank]], which))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def search_shard(texts: list[str | None], items: tuple[tuple[str, str], ...], windows: Windows) -> list[dict]:
    """For each text its words, the items found, the word ranges hit, and the longest matches."""
    lookup = windows.vocabulary.get
    numbers, sizes = [], []
    for text in texts:
        words = split_words(text)
        sizes.append(len(words))
        numbers.append(np.fromiter(map(lookup, words, repeat(0)), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))  # no match runs on into the next text
    first = np.cumsum([0, *(n + 1 for n in sizes)])
    out = [{"n_words": n, "items": [], "hits": [], "matches": []} for n in sizes]
    if not len(windows.low) or not texts:
        return out
    at, which = _occurrences(np.concatenate(numbers), windows)
    many = windows.first[which + 1] - windows.first[which]
    place = np.repeat(windows.first[which], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    at, length = np.repeat(at, many), np.repeat(windows.length[which], many)
    item, word = windows.item[place], windows.item_word[place]
    # Windows of one item that follow each other in both texts are one longer match.
    order = np.lexsort((at, at - word, item))
    at, length, item, word = at[order], length[order], item[order], word[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (word[1:] != word[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at))[:len(begin)] - 1
    start, stop = at[begin], at[end] + length[end]
    doc = np.searchsorted(first, start, "right") - 1
    for row in np.lexsort((start, doc)):
        d = out[doc[row]]
        name, a, b = items[item[begin[row]]][0], int(start[row] - first[doc[row]]), int(stop[row] - first[doc[row]])
        d["matches"].append({"item": name, "item_word": int(word[begin[row]]), "word": a, "words": b - a})
        if d["hits"] and a <= d["hits"][-1]["end"]:
            d["hits"][-1]["end"] = max(b, d["hits"][-1]["end"])
        else:
            d["hits"].append({"start": a, "end": b})
    for d in out:
        d["items"] = sorted({m["item"] for m in d["matches"]})
    return out


def in_shards(texts: list[str | None], most: int = CHARS_PER_SHARD) -> Iterator[list[str | None]]:
    """The texts in order, in runs of at most ``most`` characters; a longer text is a run of its own."""
    shard, chars = [], 0
    for text in texts:
        if shard and chars + len(text or "") > most:
            yield shard
            shard, chars = [], 0
        shard.append(text)
        chars += len(text or "")
    if shard:
        yield shard


def _search(text: Column, items: tuple[tuple[str, str], ...], window: int) -> Column:
    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.Series:
        windows = item_windows(items, window)
        found = [row for shard in in_shards(texts.tolist()) for row in search_shard(shard, items, windows)]
        return pd.DataFrame(found, columns=["n_words", "items", "hits", "matches"])

    return search(text)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = 10, block_chars: int = 64_000_000,
                      into: str = "overlap") -> DataFrame:
    """``docs`` with a struct column ``into``: what each text shares with the benchmark.

    Fields: ``n_words``; ``n_hit``, the words inside any occurrence of ``window``
    consecutive words of an item (an item with fewer words counts as a whole);
    ``items``, the ids found as strings, sorted; ``matches``, each longest match with
    its item, place there, place in the text and length in words. Null and empty texts
    have no words; null or empty items match nothing; repeated rows are searched each.

    Items are shipped to the executors in blocks of about ``block_chars`` characters,
    so a benchmark of any size is searched whole, with one search column for each block.
    """
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).where(
        F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        name = f"_{into}_{block}"
        docs = docs.withColumn(name, _search(F.col(text), tuple((r.id or "", r.text) for r in rows), window))
        found.append(name)

    def gathered(field: str) -> Column:
        return F.flatten(F.array(*(F.col(f"{name}.{field}") for name in found)))

    def add(done: Column, hit: Column) -> Column:
        fresh = F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["to"]))
        return F.struct((done["n"] + fresh).alias("n"), F.greatest(done["to"], hit["end"]).alias("to"))

    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(F.array_sort(gathered("hits")), F.struct(zero.alias("n"), zero.alias("to")), add,
                        lambda done: done["n"])
    return docs.withColumn(into, F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(gathered("items"))).alias("items"),
        gathered("matches").alias("matches"))).drop(*found)
