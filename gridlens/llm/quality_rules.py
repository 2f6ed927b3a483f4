"""Quality rules: too short, too repetitive, or little left without the host's stock lines.

Everything here is built-in column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlens.llm.tables import stored
from gridlens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is stock if more than this many different texts of its host carry it.
MAX_LINE_TEXTS = 10
#: A document is depleted if its other lines hold less than this share of its characters.
MIN_LEFT_PERCENT = 30
#: Characters at either end of a line that an edit elsewhere in the line leaves as they are.
#: Lines that share one end are compared by their words.
END_CHARS = 20
#: A line's words are compared by this many of their hashes, the smallest ones.
WORD_HASHES = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BLANKS = r"[ \t-\r]+"
_WORD = r"[^ \t-\r]+"
_SYMBOLS = r"[^#*$%&|<>]+"


def quality_verdicts(docs: DataFrame, max_line_texts: int = MAX_LINE_TEXTS,
                     min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """Measure every document and decide whether it is worth keeping.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host); other columns are ignored.
    Returns one row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept.  A null or wordless text has zero counts and fails
    for being short.  Rows with the same doc_id are judged together for stock lines; a row
    without doc_id is judged by its own counts only; rows without source share one host.
    """
    depleted = depleted_documents(docs, max_line_texts, min_left_percent)
    measured = measure(docs, "doc_id").select("row.*", *COUNTS, "base_failed")
    return (measured.join(depleted.withColumn("depleted", F.lit(True)), "doc_id", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull())
            .drop("depleted"))


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated three-word windows.

    The ``carried`` columns come along inside the struct ``row``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(
        F.struct(*carried).alias("row"),
        F.transform(F.filter(F.split(text, _BLANKS), lambda w: w != ""),
                    lambda w: F.xxhash64(w)).alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, _WORD, ""))).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"))
    counted = lines.select(
        "row", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows().alias("windows"))
    # Sorting puts equal windows side by side; their positions then give the words covered.
    ordered = counted.withColumn("windows", F.expr(
        "if(size(array_distinct(windows.h)) = size(windows), array(), sort_array(windows))"))
    repeated = ordered.withColumn("at", F.expr(
        "sort_array(transform(filter(windows, (w, i) -> "
        "(i > 0 and windows[i - 1].h = w.h) or (i + 1 < size(windows) and windows[i + 1].h = w.h)), "
        "w -> w.i))"))
    covered = F.expr("aggregate(transform(at, (p, i) -> if(i + 1 < size(at), "
                     "least(3, at[i + 1] - p), 3)), 0L, (total, n) -> total + n)")
    measured = repeated.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               covered.alias("n_repeat_words"))
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _windows() -> Column:
    """(h, i) for each three-word window: its hash and position."""
    return F.expr(
        "transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)), "
        "i -> named_struct('h', xxhash64(words[i], words[i + 1], words[i + 2]), 'i', i))")


def depleted_documents(docs: DataFrame, max_line_texts: int = MAX_LINE_TEXTS,
                       min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """Ids of documents that hold little besides the stock lines of their host."""
    rows, stock = _lines_and_stock(docs, max_line_texts)
    return (_with_stock(rows, stock).groupBy("doc_id").agg(_depleted(min_left_percent).alias("depleted"))
            .where("depleted").select("doc_id"))


def _lines_and_stock(docs: DataFrame, max_line_texts: int) -> tuple[DataFrame, DataFrame]:
    """All lines of all documents, and the (host, line) pairs that are stock.

    Lines are compared by a hash after lower-casing and squeezing blanks.  What counts is in
    how many different texts of a host a line stands; equal texts count once.  Light edits of
    one text are no reason to reject every copy, so a line isn't stock if most of its texts are
    edited copies: texts whose lines of their own mostly are edits of common lines.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)), lambda line: F.struct(
        _plain(line).alias("plain"), F.length(line).cast("long").alias("chars")))
    hashed = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("host"),
        F.transform(plain, lambda line: F.struct(
            F.xxhash64(line.plain).alias("line"),
            F.hash(F.substring(line.plain, 1, END_CHARS)).alias("head"),
            F.hash(F.substring(line.plain, -END_CHARS, END_CHARS)).alias("tail"),
            F.slice(F.array_sort(F.array_distinct(F.transform(F.split(line.plain, " "), lambda w: F.hash(w)))),
                    1, WORD_HASHES).alias("words"),
            line.chars.alias("chars"))).alias("lines"))
    texts = stored(hashed.withColumn("text", F.xxhash64(F.array_sort("lines.line"))), "lines")
    rows = texts.select("doc_id", "host", "text", F.inline("lines"))
    common = stored(rows.groupBy("host", "line", "text").agg(F.lit(1).alias("one"))
                    .groupBy("host", "line").agg(F.count("*").alias("texts"))
                    .where(F.col("texts") > max_line_texts), "common-lines")
    return rows, _without_edited_copies(rows, common, max_line_texts).withColumn("stock", F.lit(True))


def _plain(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, _BLANKS, " ")))


def _with_stock(rows: DataFrame, stock: DataFrame) -> DataFrame:
    return rows.join(stock, ["host", "line"], "left")


def _depleted(min_left_percent: int) -> Column:
    left = F.sum(F.when(F.col("stock").isNull(), F.col("chars")).otherwise(0))
    return 100 * left < min_left_percent * F.sum("chars")


def _without_edited_copies(rows: DataFrame, common: DataFrame, max_line_texts: int) -> DataFrame:
    """(host, line) of the common lines that stand in enough texts besides edited copies."""
    shared = rows.join(common.select("host", "line"), ["host", "line"])
    own = rows.join(common.select("host", "line"), ["host", "line"], "left_anti")
    edits = (_edited_lines(own, shared, "head").unionByName(_edited_lines(own, shared, "tail"))
             .distinct().withColumn("edit", F.lit(True)))
    balance = F.sum(F.when(F.col("edit"), F.col("chars")).otherwise(-F.col("chars")))
    edited = (own.join(edits, ["host", "line"], "left")
              .groupBy("host", "text").agg(balance.alias("balance")).where("balance > 0")
              .select("host", "text", F.lit(1).alias("copy")))
    return (shared.select("host", "line", "text").distinct()
            .join(edited, ["host", "text"], "left")
            .groupBy("host", "line").agg(F.count("*").alias("texts"), F.count("copy").alias("copies"))
            .where((F.col("texts") - F.col("copies") > max_line_texts) & (2 * F.col("copies") < F.col("texts")))
            .select("host", "line"))


def _edited_lines(own: DataFrame, shared: DataFrame, end: str) -> DataFrame:
    """(host, line) of the ``own`` lines that share one ``end`` and most words with common lines.

    Words are looked up one by one, so no line is paired with every line that ends like it.
    """
    known = (shared.select("host", end, F.size("words").alias("most"), F.explode("words").alias("word"))
             .groupBy("host", end, "word").agg(F.min("most").alias("most")))
    candidates = own.join(known.select("host", end).distinct(), ["host", end], "left_semi")
    words = candidates.select("host", "line", end, F.size("words").alias("n"), F.explode("words").alias("word")).distinct()
    return (words.join(known, ["host", end, "word"]).groupBy("host", "line", "n")
            .agg(F.count("*").alias("same"), F.max("most").alias("most"))
            .where(2 * F.col("same") > F.greatest("n", "most")).select("host", "line"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns.

    Null texts fail for being short.  Rows with the same doc_id are judged together for stock
    lines, and repeated rows stay repeated.
    """
    # A plain filter would be pushed below the steps that measure and repeat all of them.
    good = measure(docs, *docs.columns).select(
        F.inline(F.when(~F.col("base_failed"), F.array("row"))))
    return good.join(depleted_documents(docs), "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table of a data folder."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
