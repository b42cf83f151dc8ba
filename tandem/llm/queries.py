"""Ready-made corpus preparation over a folder of tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm import (
    archives,
    decontamination,
    html_text,
    importance,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_network,
    quality_rules,
    secrets,
    surrogates,
)
from tandem.llm.words import same_rows


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether the checksum of the doc_id as text leaves ``part`` when divided by ``parts``."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part).alias("held_out")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, in runs of ten words."""
    found = decontamination.benchmark_overlap(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), length=10
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("n_near").cast("long").alias("n_near"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to: three-word shingles, at most three bits apart."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), length=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, by known form and by entropy."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def digest(spans: Column) -> Column:
        known = F.filter(spans, lambda s: s["kind"] != "entropy")
        return F.struct(
            *(count(spans, kind) for kind in secrets.KNOWN),
            F.sha2(listed(known), 256).alias("base_sha256"),
            listed(spans).alias("spans"),
        )

    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    # As the argument of a lambda the list of secrets is computed once, not for each column.
    return found.select("doc_id", F.inline(F.transform(F.array("secrets"), digest)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable faults of each document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    counts = [F.col(f"verdict.{c}").alias(c) for c in quality_rules.COUNTS]
    return judged.select(
        "doc_id", *counts, F.col("verdict.failed").alias("base_failed"), F.col("verdict.kept").alias("kept"), "verdict.probability"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture takes that weighs the sources 3, 1, 2 in turn."""
    mixture = mixing.mix(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    taken = mixture.pieces.groupBy("doc_id", "text_key").agg(F.sum("n_words").alias("taken"))
    return same_rows(mixture.documents, taken, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = _table(spark, tables_dir, "documents")
    filters = language.learn(language.training_texts(docs.where(~_held_out(4, 2))))
    found = language.identify(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", _held_out(4, 2), F.col("language.lang").alias("lang_pred"), "language.score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds of the documents."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~_held_out(3, 1)).select("doc_id", "quality")
    network = quality_network.train(docs, labels)
    scores = quality_network.score(docs, network)
    return scores.select("doc_id", _held_out(3, 1), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or whose notices it contains."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


def private_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key="corpus")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its archive record tells it, after packing all pages in archives and reading those back."""
    found = archives.read_archives(archives.write_archives(_table(spark, tables_dir, "pages")))

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents of twenty words or more, drawn by their likeness to the benchmark."""
    drawn = importance.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), share=25, least_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
