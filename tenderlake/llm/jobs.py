"""Jobs that run the operators with production settings on the Parquet tables in an input folder.

`documents` has `doc_id`, `text`, `source` and `lang`; `benchmark` has `item_id` and `text`; and
`labels` has `doc_id` and the flags `quality` and `toxic`. Most reports return one row per document.
Pipeline stages take documents and return the input for the next stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_count,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tenderlake.llm import (
    chat,
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    periodic_runs,
    quality,
    sharding,
    simhash,
    source_divergence,
    suffix_dedup,
    token_counts,
)
from tenderlake.llm.documents import annotate, document_key
from tenderlake.llm.expressions import total_span_length
from tenderlake.llm.text_classifier import TextClassifier, fit_classifier
from tenderlake.sources.folders import materialize

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SHARDS = 40
JACCARD_SHINGLE_WORDS, JACCARD_PERCENT = 4, 85

# A single conversation can make up a third of a log, which is too large for one row.
CHAT_ROW_CHARS = 16_000_000


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _train_quality_classifier(spark: SparkSession, input_dir: str) -> TextClassifier:
    """Train on the labelled documents. The positive class is high quality and not toxic."""
    is_good = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    labels = read_table(spark, input_dir, "labels").select(
        "doc_id", is_good.alias("good")
    )
    return fit_classifier(read_table(spark, input_dir), labels)


def _site_columns() -> quality.Site:
    """Use `source` as the host and `lang` as the path, since the documents have no URL."""
    return quality.Site(col("source"), col("lang"))


def _build_mix_plan(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each text with previously seen three-line windows removed, plus removal counts."""
    return line_dedup.remove_repeated_lines(read_table(spark, input_dir)).select(
        "doc_id",
        zeroifnull(array_size(line_dedup.split_lines("text")))
        .cast("bigint")
        .alias("n_lines"),
        total_span_length(col("removed_lines")).alias("n_removed"),
        size("removed_lines").cast("bigint").alias("n_spans"),
        col("kept_text").alias("text"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, input_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mixing.with_mix_plan(docs, _build_mix_plan(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each text duplicate 400-byte substrings cover, and the remaining `text`.

    A duplicate passage of over 50 words can be shorter than 400 bytes. Its words are counted in
    `n_repeated_words` but not removed. `has_repeats` flags documents with either kind of duplicate.
    """
    docs = suffix_dedup.with_repeated_passages(read_table(spark, input_dir))
    return suffix_dedup.remove_repeated_strings(docs).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        total_span_length(col("removed_bytes")).alias("n_removed"),
        size("removed_bytes").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        col("kept_text").alias("text"),
        total_span_length(col("repeated_words")).alias("n_repeated_words"),
        (size("removed_bytes") + size("repeated_words") > 0).alias("has_repeats"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and the items matched."""
    docs = read_table(spark, input_dir)
    benchmark = read_table(spark, input_dir, "benchmark")
    word_count = zeroifnull(regexp_count("text", lit(decontamination.WORD_PATTERN)))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    doc_lengths = docs.select(
        document_key(), "doc_id", word_count.cast("bigint").alias("n_words")
    )
    matches = decontamination.find_passages(docs, benchmark)
    return annotate(
        doc_lengths, matches, decontamination.hit_columns, key=col("doc")
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("hit_words")).alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def build_token_report(docs: DataFrame, edits: Column) -> DataFrame:
    """Report each document's token count before and after applying `edits` to its stored tree."""
    tokenized = materialize(token_counts.with_token_counts(docs))
    tokenized = tokenized.select(
        "doc_id", "text", "token_tree", "n_tokens", edits.alias("edits")
    )
    edited = token_counts.apply_edits(
        tokenized.withColumnRenamed("n_tokens", "given"), col("edits")
    )
    return edited.selectExpr(
        "doc_id", "given AS n_tokens", "n_tokens AS n_tokens_edited", "reencoded_chars"
    )


def shard_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's position in byte-balanced shards, with its size and checksum.

    `law` names the balancing criterion. `grown_shard`, the row's assignment if one more shard were
    added, is null because balancing by bytes would move every shard boundary.
    """
    return sharding.assign_shards(read_table(spark, input_dir), SHARDS).select(
        "doc_id",
        sharding.row_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_chat_report(events: DataFrame) -> DataFrame:
    """Format each conversation in an event log, then parse it back into counts and digests."""
    return chat.audit_formatted_conversations(
        chat.format_conversations(events, row_chars=CHAT_ROW_CHARS)
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring ASCII case."""
    copies = exact_dedup.find_copies(read_table(spark, input_dir))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and non-toxic, with its signals."""
    docs = read_table(spark, input_dir)
    scored = quality.with_quality_score(
        docs, _train_quality_classifier(spark, input_dir), _site_columns()
    )
    return scored.select(
        "doc_id", "score", "kept", "evidence", "host_rate", "path_rate"
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clustered = simhash.with_near_duplicate_clusters(read_table(spark, input_dir))
    return clustered.select("doc_id", fingerprint_hex, "component_id")


def source_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each source's divergence from others in its language, and ten distinctive terms."""
    return source_divergence.audit_sources(read_table(spark, input_dir))


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its highest-exponent run, and two digests.

    Ties go to the first run, and the run's columns are null if there is none. One digest covers
    a 'start,length,period' line for each run, and the other covers the collapsed text.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    with_runs = periodic_runs.with_periodic_runs(docs.select("doc_id", "text"))
    return with_runs.withColumn(
        "best", aggregate("runs", get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's shingle count and the smallest id in its Jaccard cluster."""
    docs = read_table(spark, input_dir)
    clustered = jaccard_join.with_jaccard_clusters(
        docs, JACCARD_SHINGLE_WORDS, JACCARD_PERCENT
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def keep_good(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Stage: drop the documents that `quality_scores` would not keep.

    Null and blank texts are dropped; without labels, nothing else is. Duplicate rows are kept or
    dropped together. A null source or language is a separate site. Empty input gives empty output.
    """
    return quality.drop_low_quality(
        docs, _train_quality_classifier(spark, input_dir), _site_columns()
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Stage: keep one document per `near_copies` cluster.

    Keeps a single row with the smallest id, sorting nulls last. Null and blank texts are duplicates
    of each other, long texts are not truncated, and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Stage: drop the documents with any `benchmark_overlap`.

    Null and empty texts are kept, and an empty benchmark drops nothing. Long texts are searched
    in full, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, input_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Stage: resample documents according to `source_mix`. Replicated rows keep the same id.

    A null source is a separate source, null text has no words, and empty input gives empty output.
    """
    return mixing.apply_mix_plan(docs, _build_mix_plan(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Stage: add the `shard` and `slot` columns from `shard_layout`.

    Every row gets a slot, including null texts and duplicates. Few or very long texts can leave
    shards empty. Existing `shard` and `slot` columns are overwritten; as in every stage, other
    columns pass through.
    """
    return sharding.assign_shards(docs, SHARDS)
