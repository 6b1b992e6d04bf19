"""Remove runs of lines that stand earlier in the corpus.

In every window of a few consecutive lines the line with the smallest hash is
the window's fingerprint, so each run at least that long has one, and the same
one wherever it stands. Fingerprints that occur once end there. Around each
of the others the match is extended both ways: every window it stands for is
compared with that window's first occurrence, and what overlaps forms one run.
A line is often a whole paragraph, so shorter runs that hold many words are
compared too, each as a fingerprint of its own. DataFrame functions only.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrierledger.plans import storage


def repeated_line_runs(
    spark: SparkSession,
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, text_key and the [start, end) runs of lines to remove, for documents that have any.

    A line goes if consecutive lines that hold it, ``min_lines`` of them or
    fewer with ``min_words`` words together, also start earlier: in a document
    with a smaller id, or further up in the same one. Words are what stands
    between white space. Rows that repeat another row count as the same
    document. Documents without an id and NULL texts are left alone.
    """
    text = F.col(text_col)
    lines = F.split(text, "\n")
    hashes = docs.where(F.col(id_col).isNotNull() & text.isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.hash(text).alias("text_key"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("words"),
    )
    windows = hashes.select(
        "doc_id",
        "text_key",
        F.explode(F.concat(*[_windows(n, min_lines, min_words) for n in range(1, min_lines + 1)])).alias("window"),
    ).select("window.*", "doc_id", "text_key")
    windows = storage.write_and_read(spark, windows, f"{storage.new_run_folder(spark, 'line_runs')}/windows")
    repeated = windows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint")
    matches = windows.join(repeated, "fingerprint", "left_semi")
    place = F.struct("doc_id", "text_key", "start")
    first = (
        matches.groupBy("fingerprint", "content")
        .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    later = matches.join(first, ["fingerprint", "content"]).where(place > F.col("first")).select("doc_id", "text_key", "start", "end")
    by_doc = Window.partitionBy("doc_id", "text_key").orderBy("start")
    reached = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    new_run = F.coalesce(F.col("start") > reached, F.lit(True))
    return (
        later.withColumn("run", F.sum(new_run.cast("int")).over(by_doc))
        .groupBy("doc_id", "text_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    )


def _windows(n: int, min_lines: int, min_words: int) -> Column:
    """The windows of ``n`` lines to compare, from the columns ``lines`` and ``words``.

    A window is left out if its first and its last ``n - 1`` lines both hold
    enough words: wherever it is repeated they are too, and together cover it.
    """

    def wordy(start: Column, n: int) -> Column:
        return reduce(operator.add, [F.get("words", start + k) for k in range(n)]) >= min_words

    def compared(start: Column) -> Column:
        fits = start + n <= F.size("lines")
        counts = fits if n == min_lines else fits & wordy(start, n)
        return counts if n == 1 else counts & ~(wordy(start, n - 1) & wordy(start + 1, n - 1))

    def window(start: Column) -> Column:
        lines = F.slice("lines", start + 1, n)
        content = F.xxhash64(lines)
        return F.struct(
            (F.array_min(lines) if n == min_lines else content).alias("fingerprint"),
            content.alias("content"),
            start.alias("start"),
            (start + n).alias("end"),
        )

    return F.transform(F.filter(F.sequence(F.lit(0), F.size("lines") - 1), compared), window)


def _kept_lines(text: Column, runs: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.exists(runs, lambda run: (i >= run["start"]) & (i < run["end"])))
    return F.when(runs.isNull(), text).otherwise(F.array_join(kept, "\n"))


def _with_runs(docs: DataFrame, runs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` beside ``found.runs``; the two sides are named apart, so no column name can clash."""
    docs, found = docs.alias("docs"), runs.alias("found")
    same = (F.col(f"docs.`{id_col}`").cast("long") == F.col("found.doc_id")) & (
        F.hash(F.col(f"docs.`{text_col}`")) == F.col("found.text_key")
    )
    return docs.join(found, same, "left")


def remove_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the repeated runs of lines taken out of the text; all rows and columns stay."""
    runs = repeated_line_runs(spark, docs, min_lines, min_words, id_col, text_col)
    columns = [F.col(f"docs.`{name}`") for name in docs.columns]
    at = docs.columns.index(text_col)
    columns[at] = _kept_lines(columns[at], F.col("found.runs")).alias(text_col)
    return _with_runs(docs, runs, id_col, text_col).select(*columns)


def line_report(
    spark: SparkSession,
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its number of lines, how many go, and the SHA-256 of the text that is left.

    NULL texts have no lines; an empty text is one empty line.
    """
    runs = repeated_line_runs(spark, docs, min_lines, min_words, id_col, text_col)
    text = F.col(f"docs.`{text_col}`")
    lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n")))
    removed = F.aggregate("found.runs", F.lit(0), lambda n, run: n + run["end"] - run["start"])
    kept = F.coalesce(_kept_lines(text, F.col("found.runs")), F.lit(""))
    return _with_runs(docs, runs, id_col, text_col).select(
        F.col(f"docs.`{id_col}`").alias("doc_id"),
        lines.cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.sha2(F.encode(kept, "UTF-8"), 256).alias("kept_sha256"),
    )
