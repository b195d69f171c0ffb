"""Archives are read back whole, also when pages hold record marks and whole false records."""

import hashlib
import os

from pyspark.sql import functions as F

from shopledger.llm.warc import END, MARK, archive_records, page_archive_round_trip, read_archives, write_archives


def expected(pages):
    firsts = {}
    for page, _, html in sorted(pages):
        data = (html or "").encode()
        if len(data) >= 100:
            firsts.setdefault(data, page)
    out = []
    for page, _, html in pages:
        data = (html or "").encode()
        first = firsts.get(data, page)
        kind = "response" if first == page else "revisit"
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), kind, None if first == page else first))
    return sorted(out)


# Made up for the test: a page that holds a complete record, and bare or cut-off marks.
FALSE_RECORD = f"{MARK}WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 4{END}page{END}"
PAGES = [
    (1, "http://a", "plain"), (2, None, None), (3, "u\r\nContent-Length: 5", FALSE_RECORD), (4, "", "x" + FALSE_RECORD * 5 + "tail é🙂"),
    (5, "b", MARK), (6, "b", MARK * 40 + END), (7, "b", "long " * 40), (8, "b", "long " * 40), (9, "c", END + "WARC/1.1"),
    (10, "d", "y" * 400_000), (11, "d", f"{MARK}Content-Length: 999999999{END}"), (12, "z", "long " * 40), (13, "z", "\x00\n\r\n"),
]


def test_false_records_inside_pages(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    for name, records in (("one", 100), ("many", 2)):
        write_archives(pages, f"{scratch}/{name}", records)
        assert sorted(map(tuple, read_archives(spark, f"{scratch}/{name}").collect())) == expected(PAGES)


def test_blocks_of_a_large_plain_archive(spark, scratch):
    rows = [(i, "u", ("w%d " % i) * (i % 90) + (FALSE_RECORD if i % 7 == 0 else "")) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive_records(pages).coalesce(1).write.option("lineSep", END).text(f"{scratch}/plain")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert sorted(map(tuple, read_archives(spark, f"{scratch}/plain").collect())) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pages_without_id(spark, scratch):
    body = "long " * 40
    rows = [(None, "a", "first"), (1, "b", body), (None, "c", body), (2, "d", body), (3, "e", "last")]
    records = archive_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    in_order = records.coalesce(1).sortWithinPartitions(F.regexp_extract("value", "Target-URI: (.)", 1))
    in_order.write.option("lineSep", END).text(f"{scratch}/no-id")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/no-id").collect()]
    want = [(None, 5, "response", None), (1, 200, "response", None), (None, 200, "response", None), (2, 200, "revisit", 1), (3, 4, "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_all_pages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pages = [tuple(r)[:3] for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, page_archive_round_trip(spark, folder).collect())) == expected(pages)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string, size int"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
