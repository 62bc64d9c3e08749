"""Web archives: write pages as WARC records, read them back, and merge their capture indexes into one order.

Pages with equal payloads are stored once: the one with the largest page_id is the `response`, the others are `revisit`
records that refer to it. Payloads shorter than `min_bytes` are always stored. A null html is an empty payload, and a null
url leaves out the address. Repeated rows give repeated records. Payloads are kept whole, however long. An empty table gives an
empty archive. Columns other than page_id, url, html and captured_at are ignored.

Each writing task leaves a run: an index of its captures, sorted by URL key and time. The runs are merged by ranges of the
key, so that a range holds a bounded share of all captures even if one URL has most of them; a loser tree merges the runs
of a range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
ORDER = ["url_key", "captured_at", "page_id"]


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: every 5 hexadecimal digits are 4 letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", ALPHABET)


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels from right to left, then path and query, such as `org,example)/a?b=1`."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html, captured_at) as gzipped WARC files to a new folder.

    Records are lines of Spark's text writer with the records' own separator, so any file system that Spark knows will do.
    All records name the archive's id in their first header; no payload can hold it, as it is drawn at random here.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "captured_at", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                         base32_sha1(F.encode(payload, "UTF-8")).alias("digest"))
    stored = (sized.where(F.col("size") >= min_bytes).groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("holder")))
    linked = sized.join(stored, (F.col("digest") == F.col("same")) & (F.col("size") >= min_bytes), "left")
    revisit = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))
    optional = lambda name, value: F.coalesce(header(name, value), F.lit(""))
    page = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.0{END}WARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>{END}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        optional("WARC-Record-ID", page(F.col("page_id"))),
        optional("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        optional("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("Payload-Length", F.col("size")),
        F.when(revisit, header("WARC-Refers-To", page(F.col("holder")))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(END), F.when(revisit, "").otherwise(F.col("payload")))
    linked.select(record).write.option("lineSep", END + END).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of an archive: page_id, url, captured_at, record_type, refers_to, payload_bytes, payload_digest, payload.

    The payload of a revisit is null. Size and digest are those of the full payload.
    """
    name = "WARC-Warcinfo-ID: "
    first = spark.read.text(path).where(F.col("value").startswith(name)).first()
    start = f"WARC/1.0{END}{first[0].strip() if first else name}{END}"
    value = spark.read.option("lineSep", start).text(path).where("value != ''")
    split = value.select(F.substring_index("value", END + END, 1).alias("head"), "value")
    header = lambda name, form="([^\r\n]*)": F.nullif(F.regexp_extract("head", f"(?m)^{name}: {form}", 1), F.lit(""))
    page = lambda name: header(name, "<urn:page:([^\r\n>]*)>").cast("long")
    payload = F.expr("substr(value, length(head) + 5, length(value) - length(head) - 8)")
    stored = header("WARC-Type") == "response"
    return split.select(
        page("WARC-Record-ID").alias("page_id"), header("WARC-Target-URI").alias("url"),
        F.to_timestamp(header("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"), header("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(stored, F.octet_length(payload)).otherwise(header("Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.encode(payload, "UTF-8"))).otherwise(header("WARC-Payload-Digest", "sha1:([^\r\n]*)")).alias("payload_digest"),
        F.when(stored, payload).alias("payload"))


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: an inner node keeps the run that lost there, so each step replays one path."""
    done = (1,)
    sources = [iter(r) for r in runs]
    heads = [(0, *x) if (x := next(s, None)) is not None else done for s in sources]
    count = len(heads)
    if not count:
        return
    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if count > 1 else 0
    while heads[best] != done:
        yield heads[best][1:]
        item = next(sources[best], None)
        heads[best] = done if item is None else (0, *item)
        node = (best + count) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def write_runs(records: DataFrame, path: str) -> None:
    """Write the captures of each task as one run, sorted by URL key, time and page."""
    keyed = records.drop("payload").withColumn("url_key", url_key(F.col("url")))
    keyed.sortWithinPartitions(*ORDER).write.parquet(path)


def merged_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the runs in one order: by `range`, then by `place` in it."""
    runs = spark.read.parquet(path)
    fields = runs.columns
    others = [c for c in fields if c not in ORDER]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        # Nulls sort first, as they do in the runs.
        keys = [[(x is not None, x or 0) if n != "url_key" else x for x in table.column(n).cast(pa.int64() if n != "url_key" else pa.string()).to_pylist()] for n in ORDER]
        parts: dict[str, list[tuple]] = {}
        for row, (run, *key) in enumerate(zip(table.column("run").to_pylist(), *keys)):
            parts.setdefault(run, []).append((*key, row))
        order = [x[-1] for x in merge_runs([sorted(p) for p in parts.values()])]  # sorting a sorted run only checks it
        out = table.take(pa.array(order)).append_column("place", pa.array(range(len(order)), pa.int64()))
        yield from out.select([*ORDER, *others, "range", "place"]).combine_chunks().to_batches()

    kinds = dict(runs.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in [*ORDER, *others]) + ", range int, place long"
    return (runs.select("*", F.col("_metadata.file_path").alias("run")).repartitionByRange(*ORDER)
            .withColumn("range", F.spark_partition_id()).mapInArrow(merge, schema))
