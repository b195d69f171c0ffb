"""Reject texts whose surface differs too much from their language's usual text.

Besides plain rules (too few words, too much repetition), a text's shares of character
classes and of its language's commonest words are compared with that language's reference by
Jensen-Shannon distance. A reference holds the median share over all documents of the
language that pass the plain rules, so neither junk nor one much-copied text sets it. Texts
below a minimum length are not judged by distance, as their shares say little.

Everything is built-in SQL functions: one pass over the texts leaves a few dozen counts per
document, and references and distances are worked out from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

#: The commonest words of each language that has a word reference.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par".split(),
    "es": "de la que el en y a los se del las un por con no una".split(),
}
WORDS_EACH = 16

#: Classes counted besides white space; all other letters and signs fall under "rest".
CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"[0-9]",
    "point": r"""[.,;:!?'"()-]""",
    "symbol": r"[#*$%&|<>]",
}

#: What holds none of these classes and is most of a text.
PLAIN = r"[\p{Ll}\x20\x09-\x0D]+"

MIN_WORDS = 50
#: Below so many words, the shares of common words are not judged.
MIN_JUDGED_WORDS = 150
#: A language needs so many documents for a reference.
MIN_REFERENCE_DOCS = 30
#: Short texts stray further by chance: to the first is added the second over the root of the words.
MAX_CLASS_DISTANCE, SHORT_TEXT_ALLOWANCE = 0.17, 0.45
MAX_WORD_DISTANCE = 0.25


def let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``value`` worked out once and called ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


#: Words of a text in windows of three that occur at least twice, from the array of words.
#: Windows are compared by 64-bit hashes; equal ones become neighbours when sorted, and the
#: length covered by the repeated ones follows from their sorted places.
REPEATED_WORDS = let(
    "transform(words, w -> xxhash64(w))",
    "h",
    let(
        "transform(slice(h, 1, greatest(size(h) - 2, 0)), (x, i) -> xxhash64(x, h[i + 1], h[i + 2]))",
        "g",
        "if(size(array_distinct(g)) = size(g), 0L, "
        + let(
            "sort_array(transform(g, (x, i) -> struct(x as x, i as i)))",
            "s",
            let(
                "sort_array(transform(filter(s, (e, k) -> e.x = get(s, k - 1).x or e.x = get(s, k + 1).x), e -> e.i))",
                "p",
                "aggregate(transform(p, (e, k) -> least(3, coalesce(get(p, k + 1) - e, 3))), 0L, (a, e) -> a + e)",
            ),
        )
        + ")",
    ),
)

REPEATED_LINES = let("filter(split(text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')", "l", "size(l) - size(array_distinct(l))")


def surface_counts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, lang and the counts that rules and distances need, in one pass."""
    text = F.coalesce(docs["text"], F.lit(""))
    base = docs.select("doc_id", "lang", text.alias("text"))
    counted = {f"c_{k}": F.regexp_count("signs", F.lit(p)) for k, p in CLASSES.items()}
    in_words = F.char_length(F.array_join("words", "")).cast("long")
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    signs = F.regexp_replace("text", PLAIN, "")
    common = F.lit(None).cast("array<int>")
    for lang, known in COMMON_WORDS.items():
        listed = ", ".join(f"'{w}'" for w in known)
        each = ", ".join(f"size(m) - size(array_remove(m, '{w}'))" for w in known)
        found = let(f"transform(filter(words, w -> lower(w) in ({listed})), w -> lower(w))", "m", f"array({each})")
        common = F.when(F.col("lang") == lang, F.expr(found)).otherwise(common)
    # Spark works out a generator's output once, and doesn't copy its expressions into later steps
    once = base.select("*", F.inline(F.array(F.struct(words.alias("words"), signs.alias("signs")))))
    return once.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length("text").cast("long").alias("chars"),
        in_words.alias("word_chars"),
        *[v.alias(k) for k, v in counted.items()],
        F.expr(REPEATED_LINES).cast("long").alias("n_dup_lines"),
        F.expr(REPEATED_WORDS).cast("long").alias("n_repeat_words"),
        common.alias("common"),
    )


def shares(counts: DataFrame) -> DataFrame:
    """Adds ``class_share`` and ``word_share``: arrays of shares that each sum to 1."""
    classes = [F.col("chars") - F.col("word_chars"), *(F.col(f"c_{k}") for k in CLASSES)]
    rest = F.col("chars") - sum(classes[1:], classes[0])
    by_class = F.array(*[c / F.col("chars") for c in [*classes, rest]])
    by_word = F.expr("concat(transform(common, c -> c / n_words), array(1 - aggregate(common, 0, (a, c) -> a + c) / n_words))")
    enough = lambda n: F.col("n_words") >= n
    return counts.withColumns(
        {"class_share": F.when(enough(MIN_WORDS), by_class), "word_share": F.when(enough(MIN_JUDGED_WORDS), by_word)}
    )


def plain_rules_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def language_references(shared: DataFrame) -> DataFrame:
    """Per language: the median share of each class and common word over its passing documents."""
    medians = lambda c, n: F.array(*[F.percentile_approx(F.col(c)[i], 0.5, 1000) for i in range(n)])
    return (
        shared.where(~plain_rules_failed() & F.col("class_share").isNotNull())
        .groupBy(F.col("lang").alias("ref_lang"))
        .agg(
            medians("class_share", len(CLASSES) + 2).alias("ref_class"),
            medians("word_share", WORDS_EACH + 1).alias("ref_word"),
            F.count("*").alias("ref_docs"),
        )
        .where(F.col("ref_docs") >= MIN_REFERENCE_DOCS)
        .drop("ref_docs")
    )


def jensen_shannon(p: str, q: str) -> Column:
    """Square root of the Jensen-Shannon divergence (base 2) of two arrays; q is scaled to sum 1."""
    part = lambda a: f"if({a} > 0, {a} * log2({a} / ((x + y) / 2)), 0D)"
    total = f"aggregate({q}, 0D, (a, v) -> a + v)"
    terms = f"zip_with({p}, transform({q}, v -> v / t), (x, y) -> ({part('x')} + {part('y')}) / 2)"
    distance = let(total, "t", f"sqrt(greatest(0D, aggregate({terms}, 0D, (a, v) -> a + v)))")
    return F.expr(f"if({p} is null or {q} is null, null, {distance})")


def judge_surface(counts: DataFrame, references: DataFrame) -> DataFrame:
    """Adds ``class_distance``, ``word_distance`` (null where not judged), ``base_failed`` and ``kept``."""
    joined = shares(counts).join(references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    most = MAX_CLASS_DISTANCE + SHORT_TEXT_ALLOWANCE / F.sqrt("n_words")
    far = (F.col("class_distance") > most) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return (
        joined.withColumn("class_distance", jensen_shannon("class_share", "ref_class"))
        .withColumn("word_distance", jensen_shannon("word_share", "ref_word"))
        .withColumn("base_failed", plain_rules_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
    )


def surface_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): counts, distances and whether it is kept.

    Null and empty texts have no words and fail. A text in a language without a reference
    (null, rare, or unknown here) is judged by the plain rules and, where its language has
    enough documents, by character classes only. Repeated rows are judged each; an empty table
    gives an empty result.
    """
    stored = fresh_location(docs.sparkSession, "surface-counts")
    surface_counts(docs).write.parquet(stored)
    counts = docs.sparkSession.read.parquet(stored)
    return judge_surface(counts, language_references(shares(counts))).select(
        "doc_id",
        "n_words",
        "word_chars",
        F.col("c_symbol").cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and verdict for every document."""
    return surface_verdicts(read_table(spark, folder, "documents"))
