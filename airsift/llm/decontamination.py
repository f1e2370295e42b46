"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from airsift.llm.frames import workspace
from airsift.llm.phrase_index import build_index, find_phrases

WINDOW_WORDS = 10


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Measure each document's overlap with ``window``-word n-grams of benchmark items. Shorter items match in full.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words in exact matches), ``item_ids`` (the items with exact matches,
    sorted as strings) and ``n_near`` (words in matches with 1 to ``slop`` inserted words).

    Null or empty texts in either table have zero words, and long texts are not truncated. The output has one row per
    input document, regardless of its id. Duplicate item ids are listed once; items with a null id count towards the
    matches but are omitted from ``item_ids``. Empty ``docs`` yields no rows, an empty ``benchmark`` yields no matches,
    and other columns are ignored.
    """
    with workspace(docs.sparkSession) as save_result:
        index = build_index(docs)
        return save_result(
            summarise_matches(index, find_phrases(index, benchmark, window, slop))
        )


def summarise_matches(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the :func:`measure_contamination` report from an existing index, which can be reused across benchmarks."""
    window_spec = Window.partitionBy("segment", "row_no", "exact").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    match_stats = (
        matches.repartition("segment", "row_no")
        .withColumn("words", newly_covered)
        .groupBy("segment", "row_no")
        .agg(
            expr("sum(words) FILTER (WHERE exact) AS n_hit"),
            expr("collect_set(item_id) FILTER (WHERE exact) AS item_ids"),
            expr("sum(words) FILTER (WHERE NOT exact) AS n_near"),
        )
    )
    indexed_docs = index.selectExpr(
        "segment", "posexplode(arrays_zip(doc_ids, doc_words)) AS (row_no, doc)"
    )
    return indexed_docs.join(match_stats, ["segment", "row_no"], "left").selectExpr(
        "doc.doc_ids AS doc_id",
        "doc.doc_words AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "sort_array(coalesce(item_ids, array())) AS item_ids",
        "coalesce(n_near, 0) AS n_near",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows with an exact benchmark match, preserving all columns.

    The join key is a hash of id and text, so a clean row is retained even if its id is null or shared with a
    contaminated row, and frequent ids or texts do not skew the join. Null and empty texts are retained. Duplicate rows
    are either all retained or all dropped.
    """
    row_key = xxhash64(docs["doc_id"], docs["text"])
    with workspace(docs.sparkSession) as save_result:
        index = build_index(docs.select(row_key.alias("doc_id"), "text"))
        contaminated_keys = save_result(
            find_phrases(index, benchmark, window).select("doc_id").distinct()
        )
    return docs.join(contaminated_keys, row_key == contaminated_keys["doc_id"], "anti")
