"""Deduplicate repeated runs of lines using a suffix array over line IDs.

Lines are split on line feeds and compared exactly. Blank lines are ignored: they neither start nor
interrupt a run, and are removed only when inside a deleted run. A run is a *duplicate* if the same
lines also start at an earlier position (by `doc_id`, then line number), including within the same
document. A duplicate is deleted if it is long enough or, regardless of length, if all of its lines
are frequent.

Edge cases: null or empty texts have no lines and are left unchanged. A null `doc_id` sorts first.
Rows with the same id and text count as one document and get the same result; different texts with
the same id are separate documents, ordered by text hash. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.llm.corpus import DOC_KEY, join_to_docs_sparse, with_doc_key, read_table
from alertloom.llm.suffix_array import SuffixArray
from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage_and_clean_up, stage

# Shorter repeats may be coincidental, e.g. two authors using the same heading.
MIN_CHARS = 100
# Lines that occur at least this often are treated as boilerplate, regardless of length.
MIN_COPIES = 20


def find_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Find the duplicate runs to delete, excluding any contained in another such run.

    A run must have at least `min_lines` lines, and either have at least `min_chars` characters or
    consist entirely of lines that occur at least `min_copies` times in `docs`.

    Each row has the document key, `first_line` and `last_line` (zero-based), `n_lines` and
    `n_chars` (excluding blank lines), and the start of an earlier occurrence: `source_doc_id` and
    `source_line`.
    """

    def compute_runs() -> DataFrame:
        lines = _find_repeated_lines(docs)
        run_starts = _with_next_rare(lines, min_copies).selectExpr(
            "at",
            "start",
            "next_rare",
            *DOC_KEY,
            "number AS first_line",
            "through - chars AS before",
        )
        run_ends = lines.selectExpr("at AS last", "number AS last_line", "through")
        sources = lines.selectExpr(
            "at AS source", "doc_id AS source_doc_id", "number AS source_line"
        )
        # Consider the longest duplicate from each line, and its prefix before the first rare line.
        candidate_ends = (
            "array_distinct(array(at + lcp - 1, least(at + lcp, next_rare) - 1))"
        )
        preceding_window = (
            Window.partitionBy("start")
            .orderBy("at", F.desc("last"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = (
            SuffixArray.of(lines)
            .deepest_intervals()
            .join(run_starts.hint("merge"), "at")
            .selectExpr("*", f"explode({candidate_ends}) AS last")
            .where(f"last - at + 1 >= {max(min_lines, 1)}")
            .join(run_ends.hint("merge"), "last")
            .withColumn("n_chars", F.expr("through - before - 1"))
            .where(f"n_chars >= {min_chars} OR last < next_rare")
            .withColumn("covered", F.max("last").over(preceding_window))
            .where("covered IS NULL OR last > covered")
            .selectExpr(
                *DOC_KEY,
                "first_line",
                "last_line",
                "last - at + 1 AS n_lines",
                "n_chars",
                "source",
            )
        )
        return lookup(runs, sources.hint("merge"), "source").drop("source")

    return stage_and_clean_up(docs.sparkSession, compute_runs)


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each original `row`, its `text` with the runs removed, and its sorted `runs`."""
    run = F.struct("first_line", "last_line", "source_doc_id", "source_line")
    runs_by_doc = runs.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(run)).alias("runs")
    )
    # Runs may overlap but are never nested, so sorting by start also sorts them by end.
    retained_slices = """zip_with(
        array(-1) || runs.last_line, runs.first_line || array(size(lines)),
        (after, until) -> slice(lines, after + 2, greatest(until - after - 1, 0)))"""
    return (
        join_to_docs_sparse(docs, stage(runs_by_doc), "left")
        .selectExpr(
            "row", "runs", r"IF(runs IS NULL, NULL, split(row.text, '\n')) AS lines"
        )
        .selectExpr(
            "row",
            rf"IF(runs IS NULL, row.text, array_join(flatten({retained_slices}), '\n')) AS text",
            "coalesce(runs, array()) AS runs",
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate runs from `docs` and drop documents that become blank as a result."""
    return (
        delete_runs(docs, find_repeated_runs(docs, min_chars, min_lines, min_copies))
        .where((F.size("runs") == 0) | F.col("text").rlike(r"\S"))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as input sequences for a suffix array.

    A repeated run cannot span a unique line, so unique lines end a sequence. `symbol` is the line
    ID, and `through` is the sequence's cumulative character count at the end of the line.
    """
    non_blank_lines = r"""filter(
        transform(split(text, '\n'), (line, number) -> struct(line, number)),
        entry -> entry.line RLIKE r'\S')"""
    hash_cols = ["high", "low"]
    lines = stage(
        with_doc_key(docs)
        .selectExpr(*DOC_KEY, f"posexplode({non_blank_lines}) AS (place, entry)")
        .selectExpr(
            *DOC_KEY,
            "place",
            "entry.number",
            "length(entry.line) + 1 AS chars",
            "xxhash64(1, entry.line) AS high",
            "xxhash64(2, entry.line) AS low",
        )
    )
    repeated = lines.groupBy(*hash_cols).count().where("count > 1")
    line_ids = stage(
        repeated.select(*hash_cols, F.monotonically_increasing_id().alias("symbol"))
    )
    sequence_window = Window.partitionBy(*DOC_KEY, F.expr("at - place"))
    return stage(
        lookup(lines, line_ids.hint("merge"), hash_cols)
        .drop(*hash_cols)
        .distinct()
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY, "place")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumns(
            {
                "start": F.min("at").over(sequence_window),
                "stop": F.max("at").over(sequence_window) + 1,
                "through": F.sum("chars").over(sequence_window.orderBy("at")),
            }
        )
    )


def _with_next_rare(lines: DataFrame, min_copies: int) -> DataFrame:
    """Add `next_rare`: the position of the first rare line at or after each line.

    A line is rare if it occurs fewer than `min_copies` times. The value is `stop` if no rare line
    remains in the sequence. Counts come from `lines`, so duplicate rows count as one document.
    """
    frequent_lines = lines.groupBy("symbol").count().where(f"count >= {min_copies}")
    reverse_window = Window.partitionBy("start").orderBy(F.desc("at"))
    rare_position = F.expr("IF(count IS NULL, at, stop)")
    lines_with_counts = lookup(lines, frequent_lines, "symbol", "left")
    return lines_with_counts.withColumn(
        "next_rare", F.min(rare_position).over(reverse_window)
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate runs removed, along with the source of each run."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_runs(docs, find_repeated_runs(docs)).selectExpr(
        "row.doc_id",
        "text",
        "bigint(coalesce(length(row.text) - length(text), 0)) AS removed_chars",
        "bigint(size(runs)) AS n_runs",
        "to_json(runs) AS runs",
    )
