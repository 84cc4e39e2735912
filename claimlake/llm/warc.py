"""Web archives (WARC 1.1): writing pages as segmented records, and reading archives back.

Payloads are stored as HTTP responses with chunked transfer framing. A record longer than one segment is continued in
further records, which may end up in any place of the archive. Reading groups them by their origin record, orders them
by segment number, verifies the total length and removes the transfer framing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, slices, stored
from claimlake.session import fresh_dir

# Block bytes that one record holds; longer blocks are continued in further records.
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
# Payloads shorter than this are stored again instead of being referred to.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 2000

# What the standard puts after every record, and between headers and their block.
_END = b"\r\n\r\n"
_PAGE = "urn:x-page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    at, parts = 0, []
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        if len(parts[-1]) != size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        at = line + 4 + size


def _name(page: int | None) -> str:
    return f"<{_PAGE}{'' if page is None else page}>"


def page_records(
    page: int | None, url: str | None, payload: bytes, refers_to: int | None, copy: str, segment_bytes: int
) -> Iterator[bytes]:
    """The records of one page without their final line ends."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": _SAME_PAYLOAD}
        block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    else:
        http = {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"}
        block = _headers("HTTP/1.1 200 OK", http) + chunked(payload)
    if len(block) <= segment_bytes:
        yield _headers("WARC/1.1", fields | {"Content-Length": len(block)}) + block
        return
    segments = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, segment in enumerate(segments, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{_PAGE}{copy}:{number}>",
                "WARC-Date": "1970-01-01T00:00:00Z",
                "WARC-Segment-Origin-ID": _name(page),
            }
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(segments) else {}
        # The set tells apart the segments of records that share an id.
        own = {"WARC-Segment-Number": number, "X-Segment-Set": copy, **last, "Content-Length": len(segment)}
        yield _headers("WARC/1.1", fields | own) + segment


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write one WARC record per page below ``path``, or several where it is long.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is stored in full and the others
    refer to it. Null html is an empty payload; rows with a null or repeated id get records of their own, and pages
    that share the smallest id of their payload are all stored in full.
    """
    pages = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    digest = F.sha2(F.col("html").cast("binary"), 256)
    # Only payloads that occur more than once: a narrow table that later steps can send to every task when small.
    repeated = stored(
        pages.filter(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies"),
        "repeated-payloads",
    )
    linked = pages.withColumn("digest", digest).join(repeated, "digest", "left")
    refers_to = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in slices(batches, "html", 4 << 20):
            records = []
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))
            for page, url, html, refers in zip(*columns, strict=True):
                count += 1
                copy = f"{TaskContext.get().partitionId()}-{count}"
                records += page_records(page, url, html.encode(), refers, copy, segment_bytes)
            yield pa.RecordBatch.from_arrays([binary_array(records)], names=["record"])

    records = linked.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(task, "record binary")
    writer = records.select(F.col("record").cast("string").alias("value")).write
    writer.option("lineSep", _END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(_END, at)
        first, *lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin = end + len(_END)
        at = begin + int(fields["content-length"]) + len(_END)
        if archive[at - len(_END) : at] != _END:
            raise ValueError("a record does not end where its length says")
        yield fields, archive[begin : at - len(_END)]


_RECORD = (
    "record_id string, record_type string, url string, digest string, refers_to string, "
    "segment_set string, number int, total long, block binary"
)


def _records(archives: DataFrame) -> DataFrame:
    names = [field.split()[0] for field in _RECORD.split(", ")]

    def record(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [*[pa.string()] * 6, pa.int32(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for x, block in parse_records(archive.as_buffer().to_pybytes()):
                    rows.append(
                        (
                            x.get("warc-segment-origin-id") or x["warc-record-id"],
                            x["warc-type"],
                            x.get("warc-target-uri"),
                            x.get("warc-payload-digest"),
                            x.get("warc-refers-to"),
                            x.get("x-segment-set"),
                            int(x.get("warc-segment-number", 0)),
                            int(x["warc-segment-total-length"]) if "warc-segment-total-length" in x else None,
                            block,
                        )
                    )
                    held += len(block)
                    if held > 4 << 20:
                        yield record(rows)
                        rows, held = [], 0
                if rows:
                    yield record(rows)

    return archives.select("content").mapInArrow(task, _RECORD)


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an HTTP response, without transfer framing."""
    head, _, body = block.partition(_END)
    lines = head.decode("latin-1").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return fields, dechunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the archives below ``path``.

    Columns: record_id and refers_to (both without brackets), url, record_type, payload (null for a revisit),
    payload_bytes and payload_digest (SHA-256 in hex), both of the full payload. A record whose segments are missing,
    whose length is wrong or whose payload does not match its digest fails the job. No archives give no rows.
    """
    records = _records(spark.read.format("binaryFile").load(path)).filter(
        F.col("record_type").isin("response", "revisit", "continuation")
    )
    whole = records.filter("number = 0").select("record_id", "record_type", "url", "digest", "refers_to", "block")
    first = F.min_by(F.struct("record_type", "url", "digest", "refers_to"), "number")
    parts = F.array_sort(F.collect_list(F.struct("number", "block")))
    joined = (
        records.filter("number > 0")
        .groupBy("record_id", "segment_set")
        .agg(first.alias("first"), F.max("total").alias("total"), parts.alias("parts"))
        .withColumn("joined", F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b)))
        .withColumn("numbers", F.sequence(F.lit(1), F.size("parts")))
        .withColumn(
            "block",
            F.when(
                (F.octet_length("joined") == F.col("total")) & (F.col("parts.number") == F.col("numbers")), F.col("joined")
            ).otherwise(F.raise_error(F.concat(F.lit("segments are missing from record "), "record_id")).cast("binary")),
        )
        .select("record_id", "first.*", "block")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, sizes, digests = [], [], []
            for kind, digest, block in zip(
                batch.column("record_type").to_pylist(), batch.column("digest").to_pylist(), batch.column("block").to_pylist(),
                strict=True,
            ):
                fields, payload = http_payload(block)
                stated = (digest or "").removeprefix("sha256:")
                if kind == "revisit":
                    payloads.append(None)
                    sizes.append(int(fields["content-length"]))
                    digests.append(stated)
                    continue
                payloads.append(payload)
                sizes.append(len(payload))
                digests.append(hashlib.sha256(payload).hexdigest())
                if digests[-1] != stated:
                    raise ValueError("a payload does not match its digest")
            ids, refers = (
                pa.array([x and x.strip("<>") for x in batch.column(c).to_pylist()], pa.string())
                for c in ("record_id", "refers_to")
            )
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column("url"), batch.column("record_type"), refers, binary_array(payloads),
                 pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"],
            )

    return whole.unionByName(joined).mapInArrow(
        task,
        "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, "
        "payload_digest string",
    )


def archived_pages(pages: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write pages to new archives in the shared folder and read them back, with page ids as numbers again."""
    path = fresh_dir(pages.sparkSession, "warc")
    write_warc(pages, path, segment_bytes=segment_bytes)
    records = read_warc(pages.sparkSession, path)
    return records.withColumns({"page_id": _page("record_id"), "refers_to": _page("refers_to")})


def _page(column: str) -> Column:
    return F.nullif(F.substring(column, len(_PAGE) + 1, 20), F.lit("")).cast("long")
