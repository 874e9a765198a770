"""Write web pages as WARC archives in bounded chunks, and read them back.

Spark cuts each payload into rows of (record, chunk number) before any Python sees it.
A payload larger than a chunk becomes several WARC segments: the first record and its
continuations, which name it, each with the SHA-1 of the payload so far. Neither side
ever joins a payload again: the reader feeds segment after segment to one running digest.

Archives are written and read with Spark's text source, so any file system that
Spark knows can hold them. A record ends with an empty line; the reader cuts files
where a record starts, and the writer ends a segment early where a payload itself
holds that text.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import ship_package

RECORD_START = "WARC/1.1\r\nWARC-Type: "
RECORD_END = "\r\n\r\n"
CHUNK_CHARS = 64 * 1024
#: Smaller equal payloads are stored again: a reference would save little.
REVISIT_MIN_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string, target_uri string, segments int"


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload an equal page with a larger id holds: (id, digest, refers_to)."""
    sized = pages.where(F.octet_length("payload") >= REVISIT_MIN_BYTES).select("id", "digest")
    kept = sized.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return sized.join(kept, "digest").where(F.col("id") < F.col("refers_to")).distinct()


def _segments(chunk: str) -> Iterator[bytes]:
    """The chunk in UTF-8, cut inside every text that looks like a record start."""
    for number, part in enumerate(chunk.split(RECORD_START)):
        if number:
            yield RECORD_START[:4].encode()
            part = RECORD_START[4:] + part
        if part or not number:
            yield part.encode()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    chunk_chars: int = CHUNK_CHARS, written_at: datetime.datetime | None = None,
) -> None:
    """Write every page as a WARC record, payload in UTF-8, to gzip files under ``path``.

    A NULL payload counts as empty. Of equal payloads of at least 1000 bytes the page with
    the largest id is stored, the others become revisit records that name it. A page without
    id gets a record id by chance, one without address no address; repeated rows give
    repeated records. ``written_at`` (default: now) is the date of all records.
    """
    ship_package()
    date = (written_at or datetime.datetime.now(datetime.timezone.utc)).astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    marked = rows.join(_find_revisits(rows).hint("shuffle_hash"), ["id", "digest"], "left")
    # A page's chunks are consecutive rows; a revisit needs none of them.
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    chunks = marked.select(
        F.col("id").cast("string").alias("id"), "url", F.col("refers_to").cast("string").alias("refers_to"), "digest",
        F.octet_length("payload").cast("long").alias("size"), F.posexplode(F.split(stored, rf"(?s)(?<=\G.{{{chunk_chars}}})", -1)).alias("number", "chunk"),
    )

    def record(kind: str, headers: dict[str, object], block: bytes = b"") -> str:
        lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
        return f"{RECORD_START}{kind}\r\n{lines}Content-Length: {len(block)}\r\n\r\n{block.decode()}"

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far, done, segment, name = hashlib.sha1(), 0, 0, ""
        for batch in batches:
            out: list[str] = []
            for page, url, refers_to, digest, size, number, chunk in batch.itertuples(index=False):
                if number == 0:
                    so_far, done, segment = hashlib.sha1(), 0, 0
                    name = f"<urn:page:{page}>" if page is not None else f"<urn:uuid:{uuid.uuid4()}>"
                address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) or None
                headers = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": address}
                if refers_to is not None:
                    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
                    out.append(record("revisit", headers | {"WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": size}))
                    continue
                for block in _segments(chunk):
                    if segment and not block:
                        continue  # the empty rest behind a last full chunk
                    so_far.update(block)
                    done, segment = done + len(block), segment + 1
                    place = {"WARC-Segment-Number": segment, "WARC-Payload-Digest": f"sha1:{so_far.hexdigest()}"}
                    if segment > 1:
                        place |= {"WARC-Record-ID": f"{name[:-1]}:segment:{segment}>", "WARC-Segment-Origin-ID": name}
                    if done == size:
                        place["WARC-Segment-Total-Length"] = done
                    out.append(record("continuation" if segment > 1 else "response", headers | place, block))
            yield pd.DataFrame({"value": out})

    chunks.mapInPandas(records, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back, one row per page with size, SHA-1 and kind, checking every segment.

    Columns: id, payload_bytes, payload_digest, record_type (response or revisit), refers_to,
    target_uri, segments. A gzip file is read by one task from start to end, so the
    segments of a record arrive in order; a missing or damaged one raises ``ValueError``.
    """
    ship_package()

    def field(head: str, name: str) -> str | None:
        found = re.search(rf"^{name}: (.*?)\r?$", head, re.M)
        return found[1] if found else None

    def page(name: str | None) -> str | None:
        return name.removeprefix("<urn:page:").removesuffix(">") if name and name.startswith("<urn:page:") else None

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far, done, number = hashlib.sha1(), 0, 0
        for batch in batches:
            rows = []
            for value in batch["value"]:
                if not value:
                    continue  # before the first record of a file
                head, _, rest = value.partition("\r\n\r\n")
                kind, size = head.partition("\r\n")[0], int(field(head, "Content-Length"))
                about = (page(field(head, "WARC-Refers-To")), field(head, "WARC-Target-URI"))
                name = page(field(head, "WARC-Segment-Origin-ID") or field(head, "WARC-Record-ID"))
                digest = field(head, "WARC-Payload-Digest").removeprefix("sha1:")
                if kind == "revisit":
                    rows.append((name, int(field(head, "WARC-Payload-Length")), digest, kind, *about, 0))
                    continue
                if kind == "response":
                    so_far, done, number = hashlib.sha1(), 0, 0
                block = rest.encode()[:size]
                so_far.update(block)
                done, number = done + size, number + 1
                if len(block) != size or so_far.hexdigest() != digest or number != int(field(head, "WARC-Segment-Number")):
                    raise ValueError(f"damaged archive: record {name}, segment {number}")
                if (total := field(head, "WARC-Segment-Total-Length")) is not None:
                    if int(total) != done:
                        raise ValueError(f"damaged archive: record {name} has {done} of {total} bytes")
                    rows.append((name, done, digest, "response", *about, number))
            if rows:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_COLUMNS.split(", ")])

    return spark.read.option("lineSep", RECORD_START).text(path).mapInPandas(pages, RECORD_COLUMNS)
