"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenisation.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, and source mixing adds ``slot``, the position in the training order. See the
``furlong.llm`` docstring for how nulls, duplicate ids and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from furlong.llm import bpe, exact_dedup, jaccard_join, jobs, language, mixing
from furlong.session import Scratch, checkpoint_to_parquet
from furlong.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or in which no known language covers half the text.

    The language model is trained on the input documents' own ``lang`` labels.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs.filter(~jobs.held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per ``slot`` in the source mix, sampling each document zero to three times."""
    return mixing.mixed_documents(jobs.build_source_mix(docs), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, replacing its text with ``n_tokens`` and token ``ids``."""
    passthrough_cols = [
        name for name in ("doc_id", "lang", "source", "slot") if name in docs.columns
    ]
    return bpe.encode(docs, jobs.load_vocabulary()).select(
        *passthrough_cols, "n_tokens", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materialising each stage as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = Store(spark, sf_dir).read("documents")
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))
