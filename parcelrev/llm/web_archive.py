"""Web archives: write pages as WARC records, read them back, and index the captures.

A payload that occurs more than once is stored once; its other captures are revisit
records that refer to it. Archives are written and read by Spark's text source: the blank
lines that end a record separate the rows, so files of any size can be written by many tasks,
on any file system, and split between tasks when read.

The index lists captures by URL key and time. Every reading task sorts what it has read
into runs; the runs are cut at common boundaries, and each range between two boundaries
merges its pieces with a loser tree, so the ranges in turn give one global order.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.llm.storage import stored
from parcelrev.operators.dimensions import bounded_broadcast
from parcelrev.session import work_dir

LINE = "\r\n"
RECORD_END = LINE * 2
VERSION = "WARC/1.0"
RECORD_START = f"{RECORD_END}{VERSION}{LINE}"
PAGE = "urn:page:"
CAPTURE = ("url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
BOUNDARY_SAMPLE = 10_000
CAPTURES_PER_RANGE = 50_000


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that the pages of a domain sort together: ``com,example)/path``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _chunked(payload: str) -> str:
    """The payload in HTTP chunks, cut inside every ``WARC/1.0``, so that none looks like a record."""
    pieces = [piece for part in payload.split(VERSION) for piece in ("/1.0", part, "WARC")][1:-1]
    return "".join(f"{len(p.encode()):x}{LINE}{p}{LINE}" for p in pieces if p) + f"0{RECORD_END}"


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while size := int(body[at:(line := body.index(b"\r\n", at))], 16):
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
    return b"".join(out)


def record_text(page_id, url: str | None, payload: str, digest: str, refers_to, captured: str) -> str:
    """One WARC record without the blank lines that end it."""
    original = pd.isna(refers_to)
    size = len(payload.encode("utf-8", "replace"))
    safe = RECORD_START not in f"{RECORD_END}{payload}{RECORD_END}"
    body = "" if not original else payload if safe else _chunked(payload)
    http = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                      f"Content-Length: {size}" if safe or not original else "Transfer-Encoding: chunked"])
    block = f"{http}{RECORD_END}{body}"
    fields = {
        "WARC-Type": "response" if original else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if pd.isna(page_id) else int(page_id)}>",
        "WARC-Date": captured,
        "WARC-Target-URI": "".join(c if c.isprintable() else "%20" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if not original:
        fields |= {"WARC-Refers-To": f"<{PAGE}{int(refers_to)}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block.encode("utf-8", "replace")))}
    return f"{VERSION}{LINE}{LINE.join(f'{k}: {v}' for k, v in fields.items())}{RECORD_END}{block}"


def write_archives(pages: DataFrame, folder: str, captured: str = "2000-01-01T00:00:00Z",
                   least_bytes: int = 0) -> None:
    """Write ``(page_id, url, html)`` to WARC files in ``folder``; a null html is empty.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    id keeps the payload. A null page id never keeps or refers to another's payload.
    """
    @F.pandas_udf("string")
    def digest(html: pd.Series) -> pd.Series:
        return html.map(lambda h: payload_digest(h.encode("utf-8", "replace")))

    @F.pandas_udf("string")
    def record(page_id: pd.Series, url: pd.Series, html: pd.Series, digest: pd.Series, refers_to: pd.Series) -> pd.Series:
        return pd.Series([record_text(*row, captured)
                          for row in zip(page_id, url, html, digest, refers_to, strict=True)], dtype=object)

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", digest("html"))
    shared = stored(pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("kept"), F.count("page_id").alias("n")).where("n > 1")
                    .select("digest", "kept"), "shared-payloads")
    refers_to = F.when(F.col("page_id") != F.col("kept"), F.col("kept"))
    (pages.join(bounded_broadcast(shared), "digest", "left")
     .select(record("page_id", "url", "html", "digest", refers_to))
     .write.option("lineSep", RECORD_END).text(folder))


def read_capture(record: str) -> tuple | None:
    """The index entry of one record, its payload checked against its digest."""
    head, _, block = record.partition(RECORD_END)
    fields = dict(line.partition(": ")[::2] for line in head.split(LINE) if ": " in line)
    if "WARC-Type" not in fields:
        return None
    block = block.encode("utf-8", "replace")[:int(fields["Content-Length"])]
    http, _, payload = block.partition(RECORD_END.encode())
    answer = dict(line.partition(": ")[::2] for line in http.decode().split(LINE) if ": " in line)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To", "").strip("<>").removeprefix(PAGE)
    size = int(answer.get("Content-Length", 0))
    if fields["WARC-Type"] == "response":
        if "Transfer-Encoding" in answer:
            payload = _unchunked(payload)
        size = len(payload)
        if payload_digest(payload) != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its digest")
    page_id = fields["WARC-Record-ID"].strip("<>").removeprefix(PAGE)
    url = fields["WARC-Target-URI"]
    return (url_key(url), fields["WARC-Date"], int(page_id) if page_id else None, url, size, digest,
            fields["WARC-Type"], int(refers_to) if refers_to else None)


def _rank(capture) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there."""
    rest = [iter(run) for run in runs if run]
    heads = [next(run) for run in rest]
    ranks: list[tuple | None] = [_rank(head) for head in heads]
    count = len(rest)
    losers = [-1] * max(count, 1)  # -1 wins against every run until all have entered

    def wins(a: int, b: int) -> bool:
        return a < 0 or b >= 0 and ranks[a] is not None and (ranks[b] is None or ranks[a] < ranks[b])

    def enter(run: int) -> None:
        node = (run + count) // 2
        while node:
            if wins(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(count):
        enter(run)
    while count and ranks[best := losers[0]] is not None:
        yield heads[best]
        heads[best] = next(rest[best], None)
        ranks[best] = None if heads[best] is None else _rank(heads[best])
        enter(best)


def spaced_captures(runs: DataFrame, step: int) -> DataFrame:
    """Every ``step``-th capture of each sorted run, as ``c``.

    Each run starts at a place of its own, so runs shorter than ``step`` are sampled evenly, too.
    """
    start = F.pmod(F.xxhash64("run"), F.lit(step))
    return runs.select(F.explode(F.filter("captures", lambda _, i: i % step == start)).alias("c"))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, in order of ``range`` and ``place``.

    Columns: ``range``, ``place``, ``url_key``, ``captured``, ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.
    """
    records = spark.read.option("lineSep", RECORD_START).text(folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = sorted(filter(None, map(read_capture, batch["value"])), key=_rank)
            if run:
                yield pd.DataFrame({"captures": [run]})

    runs = stored(records.mapInPandas(read, f"captures array<struct<{CAPTURE}>>")
                  .withColumn("run", F.monotonically_increasing_id()), "capture-runs")
    total = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    spaced = spaced_captures(runs, int(total // BOUNDARY_SAMPLE) + 1)
    sample = sorted(_rank(r) for r in spaced.select("c.url_key", "c.captured", "c.page_id").collect())
    ranges = int(total // CAPTURES_PER_RANGE) + 1
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, captures in zip(batch["run"], batch["captures"], strict=True):
                captures = [tuple(c.values()) for c in captures]
                ends = [bisect_right(captures, bound, key=_rank) for bound in bounds] + [len(captures)]
                for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                    if a < b:
                        yield pd.DataFrame({"range": [i], "run": [run], "captures": [captures[a:b]]})

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        merged = merge_runs([tuple(c.values()) for c in piece] for piece in pieces["captures"])
        out = pd.DataFrame(merged, columns=[c.split()[0] for c in CAPTURE.split(", ")], dtype=object)
        out.insert(0, "place", range(len(out)))
        out.insert(0, "range", pieces["range"].iloc[0])
        return out

    return (runs.mapInPandas(cut, f"range long, run long, captures array<struct<{CAPTURE}>>")
            .groupBy("range").applyInPandas(merge, f"range long, place long, {CAPTURE}"))


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` (default: a fresh working folder) and index them."""
    folder = folder or work_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return capture_index(pages.sparkSession, folder)
