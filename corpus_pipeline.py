"""Turn raw documents into packed training sequences: quality filter, language filter, deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
three filters preserve all input columns, including extra ones. Every stage returns an empty
result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.language import filter_languages, fit_language_model
from plumbline.llm.quality import filter_quality
from plumbline.llm.queries import pack_documents, read_corpus
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.storage import ScratchSpace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts count as too short."""
    return filter_quality(docs)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for half of the words.

    The model is fitted on the input's ``lang`` labels and predicts from text alone, so a null ``lang``
    does not count against a document. If there is no training data, the input is returned unchanged.
    """
    model = fit_language_model(docs)
    return filter_languages(docs, model) if model.languages else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group, even if that row is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids in chunks, with each chunk's sequence and offset.

    A null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("simhash_near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result in shared scratch storage."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
