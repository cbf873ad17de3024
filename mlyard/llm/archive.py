"""Web archives: one zstandard frame for each record, with the dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import table
from mlyard.session import fresh_path

#: First bytes of a zstandard frame, of a skippable frame, and of the skippable frame that holds a dictionary.
FRAME, SKIPPABLE, DICTIONARY = 0xFD2FB528, 0x184D2A50, 0x184D2A5D

#: An empty skippable frame. All its bytes are ASCII, so Spark's text writer can put it between
#: rows as a line separator, and what it writes is a valid zstandard file on any file system.
SEPARATOR = struct.pack("<II", SKIPPABLE, 0).decode()

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1_000
#: Payload bytes of one archive file, on average.
FILE_BYTES = 32 << 20
#: Payloads that the dictionary is trained on, the most bytes of each, and the size of the dictionary.
SAMPLES, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 20_000, 64 << 10

RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def train_dictionary(records: DataFrame) -> bytes:
    """A dictionary from a bounded random sample of payloads; few or tiny samples give a plain one."""
    head = F.substring("payload", 1, SAMPLE_BYTES)
    draw = F.xxhash64("record_key", "target_uri")
    drawn = records.where(F.length("payload") > 0).withColumn("draw", draw)
    last = drawn.select("draw").orderBy("draw").limit(SAMPLES).agg(F.max("draw")).first()[0]  # numbers only, as every task sends its lowest
    rows = drawn.where(F.col("draw") <= F.lit(last)).select(head.alias("p")).limit(SAMPLES).collect()
    samples = [bytes(r["p"]) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"


def with_revisits(records: DataFrame) -> DataFrame:
    """Turn later copies of a payload into references.

    ``records`` has record_key (a number or text), target_uri and payload.
    Of the records with equal payloads of ``REVISIT_BYTES`` or more, that with
    the largest key keeps its payload; the others refer to it and carry none.
    Digests are grouped with a partial step, so a payload shared by very many
    records is no hot group. Records without a key stay whole.
    """
    body = F.coalesce(F.col("payload"), F.lit(b""))
    sized = records.withColumn("payload", body).withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    large = sized.where(F.col("payload_bytes") >= REVISIT_BYTES)
    first = large.groupBy("payload_digest").agg(F.max("record_key").alias("kept"), F.count("record_key").alias("n")).where("n > 1").drop("n")
    again = (F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("record_key") < F.col("kept"))
    joined = sized.join(first, "payload_digest", "left").withColumn("again", F.coalesce(again, F.lit(False)))
    return joined.select(
        F.col("record_key").cast("string").alias("record_id"),
        F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(F.col("again"), F.col("kept").cast("string")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~F.col("again"), F.col("payload")).alias("payload"),
    )


def _one_line(value: str) -> str:
    return value.encode("unicode_escape").decode()


def encode_record(row, date: str) -> bytes:
    """The bytes of one record: headers, an empty line, the payload and two line ends. ``date`` is in ISO 8601, UTC."""
    payload = b"" if row.payload is None else bytes(row.payload)
    fields = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": None if row.record_id is None else f"<urn:record:{_one_line(row.record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row.target_uri is None else _one_line(row.target_uri),
        "WARC-Refers-To": None if row.refers_to is None else f"<urn:record:{_one_line(row.refers_to)}>",
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
        "WARC-Payload-Length": row.payload_bytes,
        "Content-Length": len(payload),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def decode_record(data: bytes) -> dict:
    """The fields of a record; a ValueError says which header or length is wrong.

    The payload of a stored HTTP response is its body. Digests may be in
    hexadecimal or base32 and are returned in hexadecimal; those of other
    algorithms than SHA-1 are returned as they are and not compared.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/1.") or not gap:
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields.get("content-length", -1))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length {length} doesn't match a record of {len(rest) - 4} bytes")
    kind, payload = fields.get("warc-type"), rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if len(digest) == 32 and ":" not in digest:
        digest = base64.b32decode(digest, casefold=True).hex()
    full = int(fields.get("warc-payload-length", len(payload)))
    wrong = digest and ":" not in digest and hashlib.sha1(payload).hexdigest() != digest.lower()
    if kind == "response" and (full != len(payload) or wrong):
        raise ValueError("the payload doesn't match its digest and length")
    plain = lambda name: None if name not in fields else fields[name].encode("latin-1", "backslashreplace").decode("unicode_escape")
    ident = lambda name: (v := plain(name)) and v.removeprefix("<").removesuffix(">").removeprefix("urn:record:")
    return {
        "record_id": ident("warc-record-id"),
        "record_type": kind,
        "target_uri": plain("warc-target-uri"),
        "refers_to": ident("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": full,
        "payload": payload if kind == "response" else None,
    }


def frames(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """(magic number, bytes) of each frame; for a skippable frame, the bytes are its content."""
    at = 0
    while at < len(data):
        (magic,) = struct.unpack_from("<I", data, at)
        if magic & ~0xF == SKIPPABLE:
            (size,) = struct.unpack_from("<I", data, at + 4)
            yield magic, data[at + 8 : at + 8 + size]
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no zstandard frame at byte {at}")
        end = at + zstandard.frame_header_size(data[at : at + 18])
        last = False
        while not last:  # a block's header: last or not, its type, its size; a repeated byte is stored once
            block = int.from_bytes(data[end : end + 3], "little")
            last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
            end += 3 + (1 if kind == 1 else size)
        end += 4 * bool(data[at + 4] & 4)  # checksum
        yield magic, data[at:end]
        at = end


def write_archives(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write records (record_key, target_uri and payload) to archive files below ``path``.

    Equal payloads are stored once, see ``with_revisits``. Every file starts
    with the dictionary and holds one frame for each record. Spark's own writer
    commits the files, so a repeated task leaves no part. The dictionary and the
    number of files come from the records as given, so payloads are moved
    twice only: to find their copies, and to the files.
    """
    primer = train_dictionary(records)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")  # one for all, so that a repeated task writes the same
    total = records.agg(F.coalesce(F.sum(F.length("payload")), F.lit(0))).first()[0]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(primer), write_checksum=True)
        for rows in batches:
            yield pd.DataFrame({"value": [packer.compress(encode_record(r, date)) for r in rows.itertuples(index=False)]})

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = [struct.pack("<II", DICTIONARY, len(primer)) + primer]
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"value": first + rows["value"].tolist()})
                first = []

    frame = with_revisits(records).mapInPandas(pack, "value binary")  # compressed before they are dealt to the files
    packed = frame.repartition(total // file_bytes + 1).mapInPandas(lead, "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files below ``path``; damaged ones stop the read with a ValueError.

    A task holds one file at a time; its records leave in small batches.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (x for rows in batches for x in rows["content"]):
            reader, out, size = zstandard.ZstdDecompressor(), [], 0
            for magic, data in frames(memoryview(content)):
                if magic == DICTIONARY:
                    primer = bytes(data)
                    if primer.startswith(struct.pack("<I", FRAME)):  # the dictionary may be compressed itself
                        primer = zstandard.ZstdDecompressor().decompressobj().decompress(primer)
                    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(primer))
                elif magic == FRAME:
                    out.append(decode_record(reader.decompressobj().decompress(data)))
                    size += out[-1]["payload_bytes"]
                if size > 8 << 20:
                    yield pd.DataFrame(out)
                    out, size = [], 0
            if out:
                yield pd.DataFrame(out)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(unpack, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back and report each record."""
    pages = table(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_key"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    path = fresh_path(spark, "archives")
    write_archives(records, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
