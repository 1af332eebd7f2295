"""Corpus jobs. Each reads full tables from a directory and returns a row-level report."""

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    exact_dedup,
    frames,
    jaccard_join,
    language,
    mixing,
    paragraph_dedup,
    pii,
    pii_patterns,
    prefix_trie,
    quality,
    suffix_dedup,
    vector_codes,
)
from furlong.llm.digests import id_list_digests
from furlong.session import checkpoint_to_parquet
from furlong.sources.store import Store

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"
FOLDS = 5
BEST_GRADE = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read("documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select("doc_id", "text")


def held_out() -> Column:
    """Return a boolean column marking the 20% of documents held out from model training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def build_source_mix(docs: DataFrame) -> mixing.Mix:
    """Mix the sources using the repeating weights 5, 2, 1, assigned in source name order."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``path``, or the default one in ``$TOKENIZER_DIR`` if omitted."""
    return bpe.Vocabulary(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return mixing.summarise_document_usage(
        build_source_mix(_read_documents(spark, data_dir))
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document and report digests for comparing runs."""
    return bpe.encode(
        _read_texts(spark, data_dir), load_vocabulary(vocabulary), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def paragraph_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs and report the removals per document."""
    return paragraph_dedup.remove_repeated_paragraphs(
        _read_texts(spark, data_dir)
    ).select(
        "doc_id",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        "removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and pick one to keep per group."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir))


def string_repeats(
    spark: SparkSession, data_dir: str, min_bytes: int = suffix_dedup.MIN_BYTES
) -> DataFrame:
    """Remove substrings that occur in an earlier document and report the removals per document."""
    return suffix_dedup.remove_repeated_strings(
        _read_texts(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_vectors(
    spark: SparkSession, data_dir: str, threshold: float = embedding_dedup.THRESHOLD
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity."""
    embeddings = Store(spark, data_dir).read("embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings, threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict every document's language."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out())
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_stretches"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split's labels and select the top-grade documents.

    Grades are 0 for toxic text, 1 for other low-quality text and 2 for clean prose.
    """
    docs = _read_texts(spark, data_dir).withColumn("held_out", held_out())
    labels = Store(spark, data_dir).read("labels").filter(~held_out())
    grade = F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic") == 0, 1 + F.col("quality")
    )
    model = quality.fit_quality_model(docs, labels.withColumn("grade", grade))
    return quality.grade_documents(docs, model, BEST_GRADE).drop("text")


def personal_data_report(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Fit a PII tagger on ``labelled_docs`` and report the PII found in each document.

    The counts and digest cover pattern matches only. ``spans`` also includes tagger predictions.
    """

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.certain)
    return pii.find_personal_data(docs, pii.fit_tagger(labelled_docs)).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in pii_patterns.KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, training the tagger on the ``pii_examples`` table."""
    labelled_docs = Store(spark, data_dir).read("pii_examples")
    return personal_data_report(_read_documents(spark, data_dir), labelled_docs)


def near_copies(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_join.find_similarity_groups(
        _read_documents(spark, data_dir), width, threshold
    )


def benchmark_hits(
    spark: SparkSession, data_dir: str, width: int = decontamination.NGRAM_SIZE
) -> DataFrame:
    """Report each document's n-gram overlap with the ``benchmark`` table."""
    benchmark = Store(spark, data_dir).read("benchmark")
    n_hit = F.aggregate(
        "hit_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark, width
    ).select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit codebooks on all embeddings and report each vector's code, error and label's total error.

    Rows with a null label form one group. The codebook digest is included for comparing runs.
    """
    embeddings = Store(spark, data_dir).read("embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings)
    encoded = vector_codes.encode_vectors(embeddings, codebooks)
    codes = checkpoint_to_parquet(
        encoded.select("vec_id", F.struct("label").alias("group"), "code", "error")
    )
    label_errors = codes.groupBy("group").agg(F.try_sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    return frames.join_summary(codes, label_errors, ["group"], "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def trie_report(trie: prefix_trie.Trie) -> DataFrame:
    """Return each trie node with a digest of the ids of the conversations that end at it.

    Single-conversation nodes skip the join: the conversation ends there if the node is a leaf.
    """
    node_keys = ["conv_id", "depth"]
    is_shared = F.col("n_convs") > 1
    end_digests = id_list_digests(
        trie.ends.filter(is_shared), node_keys, "member_id", "ends_sha256"
    )
    leaf_digest = F.when(
        F.col("n_children") == 0, F.sha2(F.col("conv_id").cast("string"), 256)
    )
    return (
        trie.nodes.filter(is_shared)
        .join(end_digests, node_keys, "left")
        .unionByName(
            trie.nodes.filter(~is_shared).withColumn("ends_sha256", leaf_digest)
        )
        .fillna({"ends_sha256": sha256().hexdigest()})
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie from the ``conversations`` table and report savings per shared prefix."""
    return trie_report(
        prefix_trie.prefix_trie(Store(spark, data_dir).read("conversations"))
    )
