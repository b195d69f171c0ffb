"""Write pages as WARC archives and read them back, telling records from look-alikes.

Archives are written and read by Spark's own text files, so they can be in any store. The
reader cuts a file at every record mark, also at those inside a page. Each cut is a candidate
record; its header says where its successor must begin. Only candidates on the chain from the
start of the file are records. Candidates whose successor is simply the next candidate form
runs, and pointer jumping then follows the few links between runs, in a number of rounds that
grows with the logarithm of their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

MARK = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Pages shorter than this are always stored whole.
MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 20_000


def archive_records(pages: DataFrame) -> DataFrame:
    """One column ``value``: the text of each page's record, without the blank lines that end it.

    Of equal payloads of at least ``MIN_SHARED_BYTES``, the page with the smallest page_id
    carries the payload; the others are revisits that name it and have no body. A null html is
    an empty payload, a null url an empty address. A null page_id is an empty number, read back as
    null; such a page always carries its payload.
    """
    payload = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    read = read.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256)).withColumn("size", F.octet_length("payload"))
    firsts = (
        read.where(F.col("size") >= MIN_SHARED_BYTES)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = read.join(firsts, F.col("digest") == F.col("same"), "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return joined.select(
        F.concat(
            F.lit(MARK),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", page("page_id")),
            line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", " ")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            line("Payload-Length", F.col("size").cast("string")),
            F.when(revisit, line("WARC-Refers-To", page("first_id"))).otherwise(""),
            line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
            F.lit("\r\n"),
            F.when(revisit, "").otherwise(F.col("payload")),
        ).alias("value")
    )


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write gzip-compressed archives of a bounded number of records into ``folder``."""
    writer = archive_records(pages).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file)
    writer.option("compression", "gzip").text(folder)


def stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of an archive between two record marks: file, block, nth, size, value."""
    return spark.read.option("lineSep", MARK).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"),
        F.octet_length("value").cast("long").alias("size"),
        "value",
    )


def candidates(raw: DataFrame) -> DataFrame:
    """What the header of each stretch says; ``digest`` only where it is a whole record by itself."""
    field = lambda name: F.regexp_extract("head", rf"(?m)^{name}: *([^\r]*)", 1)
    number = lambda name: F.expr(f"try_cast(regexp_extract(head, '(?m)^{name}: *([0-9]+)', 1) as bigint)")
    head = F.when(F.instr("value", END) > 0, F.concat(F.substring_index("value", END, 1), F.lit(END)))
    parsed = raw.withColumn("head", head)
    known = parsed.select(
        "*",
        F.octet_length("head").cast("long").alias("head_size"),
        number("Content-Length").alias("length"),
        number("Payload-Length").alias("payload_bytes"),
        field("WARC-Type").alias("record_type"),
        F.expr("try_cast(regexp_extract(head, '(?m)^WARC-Record-ID: *<urn:page:(-?[0-9]+)>', 1) as bigint)").alias("page_id"),
        F.expr("try_cast(regexp_extract(head, '(?m)^WARC-Refers-To: *<urn:page:(-?[0-9]+)>', 1) as bigint)").alias("refers_to"),
        F.regexp_extract("head", r"(?m)^WARC-Payload-Digest: *sha256:([0-9a-f]{64})", 1).alias("named_digest"),
    )
    whole = F.col("size") == F.col("head_size") + F.col("length") + len(END)
    body = F.expr(f"substring(cast(value as binary), cast(head_size as int) + 1, cast(size - head_size - {len(END)} as int))")
    return known.withColumn("digest", F.when(whole, F.sha2(body, 256))).drop("value", "head")


def with_starts(found: DataFrame) -> DataFrame:
    """Adds ``start``: where in its file the mark before each stretch begins.

    Sizes are summed within each block of a file and then over the blocks. What lies before a
    file's first mark (nothing, in sound archives) is left out.
    """
    step = F.col("size") + len(MARK)
    in_block = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("file", "block").agg(F.sum(step).alias("block_size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("base"))
    placed = found.withColumn("inner", F.coalesce(F.sum(step).over(in_block), F.lit(0))).join(blocks, ["file", "block"])
    start = F.col("base") + F.col("inner") - len(MARK)
    return placed.withColumn("start", start).where("start >= 0").drop("base", "inner", "nth", "block")


def reachable(placed: DataFrame) -> DataFrame:
    """Adds ``is_record``: whether the chain from the file's start leads to the candidate."""
    spark = placed.sparkSession
    placed = placed.withColumn("next", F.col("start") + len(MARK) + F.col("head_size") + F.col("length") + len(END))
    in_file = Window.partitionBy("file").orderBy("start")
    breaks = F.when(F.lag("next").over(in_file).eqNullSafe(F.col("start")), 0).otherwise(1)
    runs = placed.withColumn("breaks", breaks).withColumn("run", F.sum("breaks").over(in_file)).drop("breaks")
    stored = fresh_location(spark, "warc-runs")
    runs.write.parquet(stored)
    runs = spark.read.parquet(stored)
    # Where each run leads: to a candidate in another run, or nowhere.
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("next"))
    places = runs.select("file", F.col("start").alias("next"), F.col("run").alias("entered"))
    links = ends.join(places, ["file", "next"]).select("file", "run", F.col("next").alias("entry"), F.col("entered").alias("to"))
    entries = runs.where("start = 0").select("file", "run", F.col("start").alias("entry"))
    jumps = links
    while not jumps.isEmpty():
        # every run reached so far also leads to where its jump ends; then jumps double
        onward = entries.select("file", "run").distinct().join(jumps, ["file", "run"])
        entries = entries.union(onward.select("file", F.col("to").alias("run"), "entry")).distinct()
        second = jumps.select("file", F.col("run").alias("to"), F.col("entry").alias("entry2"), F.col("to").alias("to2"))
        jumps = jumps.join(second, ["file", "to"]).select("file", "run", F.col("entry2").alias("entry"), F.col("to2").alias("to"))
        step = fresh_location(spark, "warc-jumps")
        entries.write.parquet(f"{step}/entries")
        jumps.write.parquet(f"{step}/jumps")
        entries, jumps = spark.read.parquet(f"{step}/entries"), spark.read.parquet(f"{step}/jumps")
    from_ = entries.groupBy("file", "run").agg(F.min("entry").alias("entry"))
    joined = runs.join(from_, ["file", "run"], "left")
    return joined.withColumn("is_record", F.coalesce(F.col("start") >= F.col("entry"), F.lit(False))).drop("run", "entry")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: page_id, record_type, payload_bytes,
    payload_digest (worked out from the payload, for revisits as named) and refers_to.

    Pages that contain record marks or whole records are put together again. An empty archive
    gives no rows.
    """
    marked = reachable(with_starts(candidates(stretches(spark, folder))))
    # A stretch that is no record belongs to the page of the record before it.
    in_file = Window.partitionBy("file").orderBy("start")
    owner = F.last(F.when(F.col("is_record"), F.col("start")), ignorenulls=True).over(in_file)
    broken = marked.withColumn("owner", owner).where("not is_record").select("file", "start", "owner")
    broken = broken.union(broken.select("file", F.col("owner").alias("start"), "owner").distinct())
    # Only files with such pages are read again; the parts of one page are as large as the page.
    again = stretches(spark, folder).join(broken.select("file").distinct(), "file", "left_semi")
    parts = with_starts(again).join(broken, ["file", "start"])
    texts = parts.groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["value"]), MARK)
    mended = texts.select("file", F.col("owner").alias("start"), joined.alias("whole"))
    size = F.col("length").cast("int")
    body = F.substring(F.col("whole").cast("binary"), F.col("head_size").cast("int") + 1, size)
    digest = F.coalesce("digest", F.sha2(body, 256))
    revisit = F.col("record_type") == "revisit"
    return (
        marked.where("is_record")
        .join(mended, ["file", "start"], "left")
        .select(
            "page_id",
            F.when(revisit, F.col("payload_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
            F.when(revisit, F.col("named_digest")).otherwise(digest).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new shared folder and return the records read back from it."""
    archives = fresh_location(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives)
