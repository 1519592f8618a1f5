"""Streaming ingest, scoring and vocabulary counting with restart-safe sinks.

Sources are folders (or single files) of Parquet rows that grow over time. The
file sink commits each micro-batch atomically with the checkpoint, so replays
after a failure never duplicate rows. Jobs that need batch-only operators
(neighbour search, ranking) run them per micro-batch in ``foreachBatch`` and
write each batch to its own folder, which makes a replayed batch overwrite
itself instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from formsight.functions.baseline import random_label
from formsight.functions.text import TEXT_FIELDS, tokens
from formsight.operators import dense
from formsight.operators.knn import KnnModel
from formsight.operators.ordinal import with_ordinal
from formsight.runtime import read_table, scratch_path
from formsight.sources.survey_csv import parse_uploads, typed_records


def _source(spark: SparkSession, source: str, pattern: str = "*.parquet",
            max_files: int | None = None) -> DataFrame:
    """A table of folder ``source``, or all Parquet files below it, as a stream.

    ``pattern`` may name one table, which is a single file or a folder of part files.
    """
    options = {"recursiveFileLookup": "true"}
    if "*" in pattern:
        options["pathGlobFilter"], path = pattern, source
        schema = spark.read.options(**options).parquet(source).schema
    else:
        # A stream's path must match a folder or several files, hence the star.
        path = f"{source.rstrip('/')}/{pattern}*"
        schema = spark.read.parquet(f"{source.rstrip('/')}/{pattern}").schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _file_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingest_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  pattern: str = "*.parquet",
                  available_now: bool = True) -> StreamingQuery:
    """Parse uploaded CSV contents (``file_id, content`` rows) into typed records as they land."""
    return _file_sink(typed_records(parse_uploads(_source(spark, source, pattern, 1))), sink, checkpoint,
                      available_now)


def score_responses_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  pattern: str = "*.parquet",
                           available_now: bool = True) -> StreamingQuery:
    """One random-baseline prediction per response_id, upserted once per key.

    Keys already seen live in the streaming state, so a repeated row adds nothing.
    """
    ids = _source(spark, source, pattern).select("response_id").dropDuplicates(["response_id"])
    return _file_sink(ids.select("response_id", random_label(F.col("response_id")).alias("prediction")),
                      sink, checkpoint, available_now)


def predict_proba_stream(spark: SparkSession, source: str, models: list, sink: str,
                         checkpoint: str, pattern: str = "*.parquet", available_now: bool = True) -> StreamingQuery:
    """Score arriving examples with models loaded once before the stream starts."""
    return _file_sink(dense.predict_proba(_source(spark, source, pattern), models), sink, checkpoint,
                      available_now)


def vocab_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  pattern: str = "*.parquet",
                        available_now: bool = True) -> StreamingQuery:
    """Running token counts of the free-text answers, kept as streaming state.

    Each micro-batch writes the counts it changed to ``<sink>/batch=<id>``.
    """
    rows = _source(spark, source, pattern)
    fields = F.array(*[F.col(f) for f in TEXT_FIELDS])
    counts = (rows.select(F.explode(fields).alias("text")).filter(F.col("text").isNotNull())
              .select(F.explode(tokens(F.col("text"))).alias("token"))
              .groupBy("token").count())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumnRenamed("count", "freq").write.mode("overwrite") \
            .parquet(f"{sink}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_vocabulary(spark: SparkSession, sink: str) -> DataFrame:
    """Latest count of every token in the sink, numbered by descending count, then token."""
    updates = spark.read.parquet(sink)
    latest = Window.partitionBy("token").orderBy(F.desc("batch"))
    freq = (updates.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
            .select("token", "freq"))
    ranked = with_ordinal(freq, [F.col("freq").desc(), F.col("token").asc()], "token_id")
    return ranked.df.select("token", "token_id", "freq")


def predict_files_stream(spark: SparkSession, source: str, model: KnnModel, sink: str,
                         checkpoint: str, pattern: str = "*.parquet", available_now: bool = True) -> StreamingQuery:
    """Score arriving test uploads with a fixed kNN model; one sink folder per micro-batch."""
    from formsight.plans.uploads import score_knn

    index = model.index()
    files = _source(spark, source, pattern, 1).filter(F.col("kind") == "test")
    records = typed_records(parse_uploads(files))

    def write(batch: DataFrame, batch_id: int) -> None:
        score_knn(model, batch, index).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------- jobs over a folder of tables

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_ingest_survey_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the upload table as a stream (run, then restarted) and return the sink."""
    source = tables_dir
    sink, checkpoint = _folders(spark, "stream-ingest")
    for _ in range(2):
        _run(ingest_stream(spark, source, sink, checkpoint, "response_files.parquet"))
    return spark.read.parquet(sink)


def stream_score_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-baseline predictions of streamed responses, one per response_id."""
    source = tables_dir
    sink, checkpoint = _folders(spark, "stream-score")
    for _ in range(2):
        _run(score_responses_stream(spark, source, sink, checkpoint, "responses.parquet"))
    return spark.read.parquet(sink)


def stream_predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed examples scored by every stored model."""
    models = dense.load_models(read_table(spark, tables_dir, "models"),
                               read_table(spark, tables_dir, "weights"))
    source = tables_dir
    sink, checkpoint = _folders(spark, "stream-proba")
    for _ in range(2):
        _run(predict_proba_stream(spark, source, models, sink, checkpoint, "examples.parquet"))
    return spark.read.parquet(sink)


def stream_vocab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of streamed responses from the running token counts."""
    source = tables_dir
    sink, checkpoint = _folders(spark, "stream-vocab")
    for _ in range(2):
        _run(vocab_counts_stream(spark, source, sink, checkpoint, "responses.parquet"))
    return current_vocabulary(spark, sink)


def stream_predict_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed test uploads scored by the kNN model fitted once on all responses."""
    from formsight.plans.uploads import fit_survey_knn

    model = fit_survey_knn(read_table(spark, tables_dir, "responses"))
    source = tables_dir
    sink, checkpoint = _folders(spark, "stream-files")
    for _ in range(2):
        _run(predict_files_stream(spark, source, model, sink, checkpoint, "response_files.parquet"))
    return spark.read.parquet(sink).select("file_id", "record_no", "id", "prediction")
