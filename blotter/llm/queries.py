"""Queries that run each operator on its full table with production settings.

Like every job in the library, these take a Spark session and `inputs`: either a directory that
contains each table as `NAME.parquet`, or a mapping from table names to sources.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    alignment,
    chat_format,
    decontamination,
    exact_dedup,
    language,
    line_templates,
    packing,
    periodic_runs,
    quality,
    simhash,
    url_filter,
)
from blotter.llm.corpus import fold, load_table, union_optional_input
from blotter.llm.url_filter import ALLOW, BLOCK
from blotter.sources.inputs import Inputs

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def template_line_dedup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove lines whose template appears in five or more documents.

    For lines longer than 50 tokens, the threshold is two documents. To avoid losing content from
    the corpus entirely, each template is kept in its first document and in that document's exact
    duplicates.
    """
    docs = load_table(spark, inputs, "documents")
    return line_templates.drop_recurring_lines(
        docs.select("doc_id", "text"), keep_first=True
    )


def exact_duplicate_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's exact-duplicate group size and the document retained for the group."""
    return exact_dedup.find_exact_duplicates(load_table(spark, inputs, "documents"))


def url_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Allow or block each page according to the crawl policy.

    If no rule matches, spam hosts and hosts in the optional `blocklist` input are blocked.
    """
    pages = load_table(spark, inputs, "pages")
    blocklist = union_optional_input(
        url_filter.find_spam_hosts(pages), inputs, "blocklist"
    )
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.create_rules_df(spark, URL_RULES), blocklist
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def simhash_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component at Hamming distance 2."""
    components = simhash.find_near_duplicates(load_table(spark, inputs, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(load_table(spark, inputs, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document, using those labelled good outside a 20% holdout as positive examples."""
    is_held_out = fold(5) == 0
    positives = load_table(spark, inputs, "labels").filter(
        ~is_held_out & (F.col("quality") == 1)
    )
    scored = quality.score_quality(load_table(spark, inputs, "documents"), positives)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "class_prior"
    )


def benchmark_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the words and benchmark items in each document's 10-gram overlap with the benchmark."""
    contamination = decontamination.find_contamination(
        load_table(spark, inputs, "documents").select("doc_id", "text"),
        load_table(spark, inputs, "benchmark"),
    )
    n_hit = F.size("hit_words").cast("long")
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language with a model trained on all but a 25% holdout."""
    docs = load_table(spark, inputs, "documents")
    is_held_out = fold(4) == 2
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", is_held_out.alias("held_out"), "language.*")


def token_alignment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each document's alignment across two tokenizers and its pairs' corpus support.

    Tokens are linked when they end at the same offset. A text with no tokens gets zero counts and
    an empty digest.
    """
    aligned = alignment.align_tokens(load_table(spark, inputs, "documents"), link="end")
    size_cols = {
        "n_a": "ids_a",
        "n_b": "ids_b",
        "n_groups": "cuts",
        "n_links": "link_a",
    }
    digest = F.when(F.size("cuts") > 0, F.sha2("groups", 256)).otherwise("")
    summary = aligned.select(
        "doc_id",
        *[
            F.size(array_col).cast("long").alias(name)
            for name, array_col in size_cols.items()
        ],
        digest.alias("groups_sha256"),
        "pairs",
    )
    with_support = alignment.with_corpus_support(summary)
    return with_support.select(
        "doc_id", *size_cols, "n_best", "count_sum", "groups_sha256"
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repetitive run, and two digests.

    Ties go to the first run. If a document has no runs, the top run's four columns are null.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        is_more_repetitive = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(is_more_repetitive, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    with_top_run = periodic_runs.collapse_runs(docs).withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    )
    single_spaced = F.trim(F.regexp_replace("collapsed", r"\s{2,}|[\t-\r]", " "))
    return with_top_run.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(single_spaced, 256).alias("collapsed_sha256"),
    )


def round_trip_chats(
    turns: DataFrame, part_bytes: int = chat_format.PART_BYTES
) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and loss text."""
    template = chat_format.ChatTemplate()
    parsed = chat_format.format_chats(turns, template, part_bytes).withColumns(
        {
            "turns": template.parse(F.col("text")),
            "loss": template.masked_text(F.col("text"), F.col("loss_mask")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    counts = {"n_turns": F.size("turns"), "formatted_chars": F.length("text")}
    texts = {"lines": F.array_join(lines, ""), "loss": F.col("loss")}
    parts = parsed.withColumns(counts | texts)
    # Digests can't be merged across parts, so this is the only place that reassembles split chats.
    reassembled = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            *[
                F.expr(f"listagg({name}) WITHIN GROUP (ORDER BY part) {name}")
                for name in texts
            ],
        )
    )
    return reassembled.union(
        parts.filter("is_whole").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL that the tests compare a query's result against."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
