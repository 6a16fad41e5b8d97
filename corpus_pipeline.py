"""A five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the previous
stage's full output. All but the last return input rows unmodified, including extra columns. Empty input produces
empty output. See ``gradewright.llm.documents`` for how nulls, duplicate ids and duplicate rows are handled.

Stage outputs are evaluated lazily when the caller writes them, so stages leave ``TEXT_BUFFERS`` set on the session.
Configs already set on the session are not overridden, and ``run`` restores the original session configuration.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradewright.llm.language import filter_by_language, learn_profiles
from gradewright.llm.mixing import apply_mix
from gradewright.llm.near_duplicates import drop_near_duplicates
from gradewright.llm.phrase_index import decontaminate
from gradewright.llm.queries import read_documents, store_and_verify, plan_training_mix
from gradewright.session import settings
from gradewright.sources.filesystem import is_complete, mark_complete
from gradewright.sources.scratch import resolve_output_folder, scratch_scope
from gradewright.sources.tables import read_table, write_table

# The default buffer sizes are tuned for narrow rows. With full documents, each buffer is a single allocation of tens
# of megabytes, and executors retain that memory through all later stages.
TEXT_BUFFERS = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Vectored reads load an entire column chunk at once, regardless of the allocation size.
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 << 10),
    "parquet.block.size": str(8 << 20),
    "parquet.page.size": str(128 << 10),
}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages."""
    _apply_text_buffer_configs(spark)
    return filter_by_language(docs, learn_profiles(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    _apply_text_buffer_configs(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    _apply_text_buffer_configs(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target weight. Repeated documents keep their ids."""
    _apply_text_buffer_configs(spark)
    return apply_mix(docs, plan_training_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row as token ids, and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as stored."""
    _apply_text_buffer_configs(spark)
    return store_and_verify(docs, output_dir)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is written as Parquet under its stage's name, and the token files under ``tokens``. Rerunning with the
    same ``output_dir`` skips completed stages, so use a new directory for new data. Without ``output_dir``, outputs
    are stored in the shared directory until the application exits.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        if not is_complete(spark, path := f"{base_dir}/{stage_name}"):
            run_stage = (
                partial(stage_fn, output_dir=base_dir)
                if stage_fn is write_tokens
                else stage_fn
            )
            with settings(spark, _get_unset_buffer_configs(spark)), scratch_scope():
                write_table(run_stage(spark, docs, sf_dir), path)
            mark_complete(spark, path)
        docs = spark.read.parquet(path)
    return docs


def _get_unset_buffer_configs(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in TEXT_BUFFERS.items()
        if spark.conf.get(key, None) is None
    }


def _apply_text_buffer_configs(spark: SparkSession) -> None:
    for key, value in _get_unset_buffer_configs(spark).items():
        spark.conf.set(key, value)
