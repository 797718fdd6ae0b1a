"""Web archives in WARC/1.1: written with an index, read back by the byte ranges of chosen records.

Each task writes one archive, every record a gzip member of its own, and returns the place of each
record; these rows are the index.  An archive of a task that failed is named by no index row, so a
repeated task does no harm.  Folders are reached through Arrow's file systems, as executors see them.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISIT_FROM_BYTES = 1000
READ_BYTES = 4 << 20
GAP_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_FIELDS = ("record_type string, refers_to {id}, payload_digest string, payload_bytes long, "
                "archive string, offset long, length long")


def with_revisits(pages: DataFrame, id_col: str, url_col: str, payload_col: str,
                  from_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """``id``, ``url`` and ``payload`` of each page with its digest and the page that it revisits.

    Of equal payloads of at least ``from_bytes`` bytes the one with the largest id is stored, and
    the others refer to it.  A null payload is empty.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    stored = (rows.where(F.col("size") >= from_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored"))
    return rows.join(stored, "digest", "left").withColumn("refers_to", refers_to).drop("stored")


def _header(fields: dict[str, object]) -> bytes:
    # a line break in a value would end its header line
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _record(id_, url, payload: str, digest: str, size: int, refers_to, date: str) -> bytes:
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload.encode()
    head = _header({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{id_}>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": size, "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None, "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)})
    return gzip.compress(head + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Writes one record for each page under ``folder`` and returns the index, itself kept there.

    ``date`` is the WARC-Date of the records.  Index columns: ``id``, ``url`` and INDEX_FIELDS.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, archive, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
        store, root = fs.FileSystem.from_uri(folder)
        try:
            for batch in batches:
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{archive}", compression=None)
                offsets, lengths = [], []
                column = dict(zip(batch.schema.names, batch.columns))
                for i in range(batch.num_rows):
                    raw = _record(*(column[c][i].as_py() for c in ("id", "url", "payload", "digest", "size", "refers_to")),
                                  date)
                    out.write(raw)
                    offsets.append(at)
                    lengths.append(len(raw))
                    at += len(raw)
                kinds = ["response" if x is None else "revisit" for x in column["refers_to"].to_pylist()]
                yield pa.record_batch(
                    [column["id"], column["url"], pa.array(kinds, pa.string()), column["refers_to"], column["digest"],
                     column["size"], pa.array([archive] * len(kinds), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "archive",
                           "offset", "length"])
        finally:
            if out is not None:
                out.close()

    rows = with_revisits(pages, id_col, url_col, payload_col)
    kind = rows.schema["id"].dataType.simpleString()
    index = rows.mapInArrow(write, f"id {kind}, url string, {INDEX_FIELDS.format(id=kind)}")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Runs [first, last) of sorted records that are close enough to be read at once."""
    first = 0
    for i in range(1, len(offsets) + 1):
        if i == len(offsets) or (offsets[i] - offsets[i - 1] - lengths[i - 1] not in range(GAP_BYTES + 1)
                                 or offsets[i] + lengths[i] - offsets[first] > READ_BYTES):
            yield first, i
            first = i


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes | None]:
    """Header fields and payload of a gzip member that holds one record; a revisit has no payload."""
    head, _, rest = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, None if fields["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that ``index`` names: any choice of rows of an index written with them.

    Rows are sorted by place, so neighbouring records come with one read.  Returns ``id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload`` (null for a
    revisit), all but ``id`` as the records have them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            archives, offsets, lengths = (batch.column(i).to_pylist() for i in (1, 2, 3))
            start = 0
            while start < len(archives):
                end = start
                while end < len(archives) and archives[end] == archives[start]:
                    end += 1
                with store.open_input_file(f"{root}/{archives[start]}") as f:
                    for a, b in _ranges(offsets[start:end], lengths[start:end]):
                        a, b = a + start, b + start
                        raw = memoryview(f.read_at(offsets[b - 1] + lengths[b - 1] - offsets[a], offsets[a]))
                        rows = []
                        for i in range(a, b):
                            at = offsets[i] - offsets[a]
                            head, payload = parse_record(raw[at:at + lengths[i]])
                            refers_to = head.get("WARC-Refers-To")
                            rows.append((head.get("WARC-Target-URI"), head["WARC-Type"],
                                         refers_to and refers_to[10:-1],
                                         head["WARC-Payload-Digest"].partition(":")[2],
                                         int(head["WARC-Payload-Length"]), payload and payload.decode()))
                        kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]
                        yield pa.record_batch(
                            [batch.column(0).slice(a, b - a), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                            names=["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
                start = end

    kind = index.schema["id"].dataType.simpleString()
    places = index.select("id", "archive", "offset", "length")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = places.repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset")
    found = places.mapInArrow(read, f"id {kind}, url string, record_type string, refers_to string, "
                                    "payload_digest string, payload_bytes long, payload string")
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))
