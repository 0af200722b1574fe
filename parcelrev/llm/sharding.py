"""Stable shard numbers by jump consistent hashing, in built-in functions only.

A key's shard follows from the key and the number of shards alone; there is no
ring or lookup table. From bucket ``b`` the key jumps to bucket
``floor((b + 1) / u)``, where ``u`` in (0, 1] is a hash of the key and ``b``, and
the last bucket below the number of shards is its shard. One more shard
therefore takes ``1 / (shards + 1)`` of the keys, and no key moves anywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrev.llm.storage import number_rows

QUICK_JUMPS = 12


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards - 1``; a null key has a shard too."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(bucket: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, bucket), 11) + 1) / F.lit(float(2 ** 53))
        target = F.floor((bucket + 1) / draw)
        return F.when(target < shards, target).otherwise(bucket)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, lambda b, _: jump(b))

    # A key makes about ln(shards) jumps; the few that are not done after the quick
    # ones go on, at most once for each shard.
    quick = jumps(F.lit(0).cast("long"), min(shards, QUICK_JUMPS))
    done = F.transform(F.array(quick),
                       lambda b: F.when(jump(b) == b, b).otherwise(jumps(b, shards)))
    return done[0].cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Every row's shard, its place there, and its shard if there were one more.

    Columns: ``key``, ``size`` (UTF-8 bytes of the text plus a 16-byte header),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``. A null text counts as empty, a null key is a key like any
    other, repeated rows each get a slot of their own, and other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"))
    return number_rows(placed, ["shard"], [key, "text_crc32"], "slot")
