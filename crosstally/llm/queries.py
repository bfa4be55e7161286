"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``.

Where an operator returns texts, the query reports their SHA-256 digests, so that runs can be
compared without storing the corpus again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from crosstally.llm import (
    chat_template,
    language_id,
    recipe,
    simhash,
    toxicity,
    url_filter,
)
from crosstally.llm.decontamination import decontaminate
from crosstally.llm.embedding_dedup import find_near_duplicate_vectors
from crosstally.llm.reply_trees import format_logs
from crosstally.llm.scoring import score_texts
from crosstally.llm.substring_dedup import remove_repeats
from crosstally.llm.support.documents import in_fold, text
from crosstally.llm.tables import read, read_documents
from crosstally.support.frames import computed_once, create_literal_df
from crosstally.support.sizing import broadcast_if_small

URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10%."""
    return score_texts(read_documents(spark, data_dir), held_out=in_fold(0, 10))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the chat template and return its text and loss spans."""
    return format_logs(read(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format chat logs, then hash the turns and loss-masked text parsed back from the output."""
    formatted = chat_template.with_loss_text(computed_once(format_logs(turns), "text"))
    parsed = formatted.withColumn("turns", chat_template.parse(col("text")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return computed_once(parsed, "turns").select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256(col("loss_text")).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicates and group within its label (cosine similarity >= 0.93)."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that also occur earlier, and hash each document's remaining text."""
    # Skip single spaces: they are by far the most common separator and are already normalised.
    normalised = regexp_replace(
        coalesce("text", lit("")), r"(?:[\t-\r]| [ \t-\r])[ \t-\r]*", " "
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(trim(normalised)).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched item ids."""
    cleaned = decontaminate(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        col("n_removed").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_removed") > 0).alias("contaminated"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its duplicate group."""
    groups = simhash.near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic, holding out 20% from training.

    Training documents labelled toxic are the positive examples. Clean labels are only used to
    estimate the class prior, for which duplicate texts count once, as in training.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(0, 5)
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
        .distinct()
    )
    hashed = docs.select("doc_id", xxhash64(text()).alias("identity"))
    labelled = hashed.join(broadcast_if_small(labels), "doc_id")
    text_labels = labelled.groupBy("identity").agg(
        F.max(col("toxic") == 1).alias("toxic")
    )
    prior = text_labels.agg((count_if("toxic") + 0.5) / (count("toxic") + 2)).first()[0]
    positives = broadcast_if_small(labels.filter("toxic = 1"))
    training = docs.filter(~held_out).join(positives, "doc_id", "left")
    scored = toxicity.score(docs, toxicity.fit(training, col("toxic") == 1, prior))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation."""
    pages = read(spark, data_dir, "pages")
    return url_filter.classify_pages(
        pages, create_literal_df(spark, url_filter.RULE_SCHEMA, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and count its spans, holding out 25% from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    return language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default training mix, with one row per document per epoch it is sampled in."""
    return recipe.training_mix(read_documents(spark, data_dir))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
