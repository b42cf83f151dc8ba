"""Benchmark decontamination with a positional inverted index.

The index holds, for each term worth looking up, where it stands in the training documents.  A
benchmark passage is cut into phrases of consecutive words.  For each phrase only the posting lists of
its two rarest terms are read; shifted by the terms' places in the phrase, both lists name the phrase's
possible starts, and their intersection leaves few.  A posting also keeps the words around it, so a
candidate is confirmed word by word without the long lists of common terms and without the texts.

Everything runs as DataFrame expressions.  The corpus is scanned twice, to count the benchmark's terms
and to write the index; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.llm.words import bounded, keyed_texts, matching_rows, same_rows, words_of
from tandem.session import materialize

#: Term of the posting that each document has just past its last word; it tells the document's length.
END = ""


def benchmark_phrases(benchmark: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """``phrase_id, phrase`` for every distinct run of ``length`` words, and ``phrase_id, item_id``.

    An item of fewer words is one phrase; an item without words has none.
    """
    runs = (
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))))
        .select("item_id", F.slice("words", F.col("first"), F.lit(length)).alias("phrase"))
        .distinct()
    )
    runs = materialize(runs, "benchmark-runs")
    phrases = materialize(
        runs.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), "benchmark-phrases"
    )
    return phrases, runs.join(phrases, "phrase").select("phrase_id", "item_id")


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n``: how often each of ``terms`` stands in the documents; absent terms have no row."""
    found = docs.select(F.explode(words_of(F.col("text"))).alias("term"))
    return found.join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))


def rarest_terms(phrases: DataFrame, counts: DataFrame, lists: int = 2) -> DataFrame:
    """``term, phrase_id, place, rank``: the places of the ``lists`` rarest terms of each phrase.

    Phrases with a term that no document has are left out: they cannot occur.
    """
    placed = phrases.select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("place", "term"))
    of_phrase = Window.partitionBy("phrase_id")
    return (
        placed.join(counts, "term")
        .withColumn("present", F.count("*").over(of_phrase))
        .withColumn("rank", F.row_number().over(of_phrase.orderBy("n", "place")))
        .where((F.col("present") == F.col("length")) & (F.col("rank") <= lists))
        .select("term", "phrase_id", "place", "rank")
    )


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Write the posting lists of ``terms``: ``term, doc_id, text_key, position, before, around``.

    ``terms`` has ``term, confirms``.  Postings of terms that confirm matches keep up to ``reach`` words
    on either side in ``around``, ``before`` of them ahead of the term.  Every document, also one
    without words, has an ``END`` posting at the position past its last word.
    """
    words = keyed_texts(docs).select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
    before = F.least(F.col("position"), F.lit(reach))
    postings = (
        words.select(
            "doc_id", "text_key", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("position", "term")
        )
        .join(terms, "term")
        .select(
            "term", "doc_id", "text_key", "position", before.alias("before"),
            F.when(F.col("confirms"), F.slice("words", F.col("position") - before + 1, before + reach + 1)).alias("around"),
        )
    )
    return materialize(postings, "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, rarest: DataFrame, slop: int = 2, near_share: float = 0.8) -> DataFrame:
    """``doc_id, text_key, phrase_id, start, length, exact`` for each place where a phrase stands.

    Exact matches have the phrase's words in a row from ``start``.  The others are proximity matches:
    the two rarest terms stand at most ``slop`` words off their distance in the phrase, and at least
    ``near_share`` of the phrase's distinct words stand around them.
    """
    starts = index.join(bounded(rarest), "term").select(
        "doc_id", "text_key", "phrase_id", (F.col("position") - F.col("place")).alias("start"), "position", "place", "rank"
    )
    # The two lists meet within the slop where neighbours in their merged order come from both.
    merged = Window.partitionBy("doc_id", "text_key", "phrase_id").orderBy("start", "rank")

    def meets(row: Column) -> Column:
        return F.coalesce((row["rank"] != F.col("rank")) & (F.abs(row["start"] - F.col("start")) <= slop), F.lit(False))

    entry = F.struct("rank", "start")
    met = (
        starts.withColumns({"previous": F.lag(entry).over(merged), "next": F.lead(entry).over(merged)})
        .where(F.col("rank") == 1)
        .join(bounded(phrases), "phrase_id")
        .where((F.size("phrase") == 1) | meets(F.col("previous")) | meets(F.col("next")))
        .select("doc_id", "text_key", "position", "phrase_id", "phrase", "start", "place")
    )
    neighbours = index.where("around is not null").select("doc_id", "text_key", "position", "before", "around")
    in_place = F.slice("around", F.greatest(F.col("before") - F.col("place") + 1, F.lit(1)), F.size("phrase"))
    exact = (F.col("start") >= 0) & (in_place == F.col("phrase"))
    near = F.size(F.array_intersect("around", "phrase")) >= near_share * F.size(F.array_distinct("phrase"))
    return (
        same_rows(met, neighbours, "inner", "position")
        .where(exact | near)
        .select("doc_id", "text_key", "phrase_id", "start", F.size("phrase").alias("length"), exact.alias("exact"))
    )


def _covered(spans: Column) -> Column:
    """How many positions the ``start, end`` spans cover together."""
    step = lambda seen, span: F.struct(
        (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["until"]), F.lit(0))).alias("n"),
        F.greatest(seen["until"], span["end"]).alias("until"),
    )
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("until"))
    return F.aggregate(F.sort_array(spans), nothing, step, lambda seen: seen["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """What each document shares with a benchmark, one row per document row.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``; other columns are ignored.
    Returns ``doc_id, text_key, n_words, n_hit`` (words inside an exact match), ``item_ids`` (the
    benchmark items with an exact match, sorted as strings; a null id counts as the item ``null``) and
    ``n_near`` (phrases that match by proximity only).

    Null and empty texts have no words and no matches.  Repeated rows each get a row, with the same
    result.  An empty benchmark matches nothing.
    """
    phrases, phrase_items = benchmark_phrases(benchmark, length)
    counts = term_counts(docs, bounded(phrases.select(F.explode("phrase").alias("term")).distinct()))
    rarest = materialize(rarest_terms(phrases, counts), "rarest-terms")
    end = docs.sparkSession.range(1).select(F.lit(END).alias("term"), F.lit(False).alias("confirms"))
    listed = rarest.groupBy("term").agg((F.min("rank") == 1).alias("confirms")).unionByName(end)
    index = build_index(docs, bounded(listed), reach=length - 1)

    item = F.coalesce(F.col("item_id").cast("string"), F.lit("null"))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    found = (
        find_phrases(index, phrases, rarest)
        .join(bounded(phrase_items), "phrase_id")
        .groupBy("doc_id", "text_key")
        .agg(
            _covered(F.collect_set(F.when(F.col("exact"), span))).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(F.col("exact"), item))).alias("item_ids"),
            F.size(F.array_except(
                F.collect_set(F.when(~F.col("exact"), F.col("phrase_id"))), F.collect_set(F.when(F.col("exact"), F.col("phrase_id")))
            )).alias("n_near"),
        )
    )
    lengths = index.where(F.col("term") == END).select("doc_id", "text_key", F.col("position").alias("n_words"))
    return same_rows(lengths, found, "left").select(
        "doc_id", "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no phrase of the benchmark."""
    hit = benchmark_overlap(docs, benchmark, length).where("n_hit > 0").select("doc_id", "text_key").distinct()
    return matching_rows(docs, hit, "left_anti")
