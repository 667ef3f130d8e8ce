"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. An index maps every record to its
file, frame and place in the frame, so a page is fetched by reading one frame. Of equal payloads
only one is stored; the other pages get revisit records that refer to it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read, shuffle_partitions, small_side, stored
from gamepulse.llm.frames import Frame, FrameReader, FrameWriter
from gamepulse.session import fresh_dir

#: Shorter payloads are always stored; a revisit record would save little.
REVISIT_BYTES = 1000
RECORDS = ("id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
INDEX = "id long, file string, frame long, at long, size long"


def _record(row, date: str) -> bytes:
    payload = b"" if row.payload is None else bytes(row.payload)
    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
    revisit = not pd.isna(row.refers_to)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row.id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {row.length}"]
    if row.url is not None:
        head.append("WARC-Target-URI: " + row.url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>"]
    head += ["Content-Type: text/html", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _parse(data: bytes, at: int = 0) -> Iterator[tuple]:
    """The records of a frame from place ``at`` on."""
    page = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"])
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        refers = head.get("WARC-Refers-To")
        yield (page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], refers and page(refers),
               digest, int(head["WARC-Payload-Length"]), None if refers else data[end + 4 : at])
        at += 4


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one record per page into archives in ``folder`` and return the stored index.

    A null payload counts as empty. Of equal payloads of at least ``revisit_bytes`` the page with
    the largest id keeps the payload. Ids are whole numbers, unique and not null; other columns
    are not archived. An empty table writes no file.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    sized = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                         F.sha1(payload).alias("digest"), F.octet_length(payload).alias("length"))
    repeated = (sized.where(F.col("length") >= revisit_bytes).groupBy("digest")
                .agg(F.max("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    repeated = small_side(stored(repeated, "repeated-payloads"))
    matched = sized.join(repeated, "digest", "left")
    matched = matched.withColumn("refers_to", F.expr("cast(nullif(refers_to, id) as string)"))  # pandas would round large numbers next to nulls
    matched = matched.withColumn("payload", F.expr("if(refers_to is null, payload, null)"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = FrameWriter(folder, f"pages-{TaskContext.get().partitionId():05d}")
        for frame in frames:
            records = [_record(row, date) for row in frame.itertuples(index=False)]
            places = [out.add(record) for record in records]
            yield pd.DataFrame([(i, *p, len(r)) for i, p, r in zip(frame["id"], places, records)],
                               columns=["id", "file", "frame", "at", "size"])
        out.close()

    return stored(matched.mapInPandas(write, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed archives: id, url, type, reference, digest, length and payload.

    Tasks share the work by frame. Revisits have a null payload and the digest and length of the
    payload that they refer to.
    """
    def frames(names: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in names:
            yield pd.DataFrame([(name, *f) for name in frame["file"] for f in FrameReader(folder, name).frames()],
                               columns=["file", "offset", "stored", "size", "checksum"])

    def records(places: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in places:
            for name, *place in frame.itertuples(index=False):
                yield _rows(_parse(FrameReader(folder, name).read(Frame(*place))))

    listed = index.select("file").distinct().mapInPandas(frames, "file string, offset long, stored long, size long, checksum long")
    return listed.repartition(shuffle_partitions(index.sparkSession)).mapInPandas(records, RECORDS)


def fetch(index: DataFrame, folder: str, ids: DataFrame) -> DataFrame:
    """The records of the given ``ids`` only; each reads just the frame that holds it."""
    def records(places: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in places:
            for (name, offset), rows in frame.groupby(["file", "frame"]):
                reader = FrameReader(folder, name)
                data = reader.read(next(f for f in reader.frames() if f.offset == offset))
                yield _rows(next(_parse(data, at)) for at in rows["at"])

    return index.join(ids.select("id").distinct(), "id").mapInPandas(records, RECORDS)


def _rows(found: Iterable[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(found, columns=[field.split()[0] for field in RECORDS.split(", ")], dtype=object)
    return out.astype({"refers_to": "Int64"})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the crawl, read it back and report what each page's record holds.

    Length and digest of stored payloads are computed from the payload that was read.
    """
    folder = fresh_dir(spark, "archives")
    records = read_archives(write_archives(read(spark, root, "pages"), folder), folder)
    return records.select(
        F.col("id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to",
    )
