"""Readers for exported documents kept as files: whole-text manifest objects
and metric-query response envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A metric query response: a status, and per series its labels and [time, value-as-text].
ENVELOPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("result", T.ArrayType(T.StructType([
            T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
            T.StructField("value", T.ArrayType(T.StringType())),
        ]))),
    ])),
])


def read_manifest_objects(spark: SparkSession, path: str, source: str, deployment_env: str,
                          region: str) -> DataFrame:
    """Whole text objects under ``path`` shaped like captured manifests.

    Each file is one object; its key is the file name without extension.
    The result has the ``text_captures`` columns the manifest parser reads.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "").alias("object_key"),
        F.col("value").alias("stdout"))
    return files.select(F.lit(source).alias("source"), "object_key", F.lit(deployment_env).alias("deployment_env"),
                        F.lit(region).alias("region"), "stdout")


def scan_metric_envelopes(responses: DataFrame, text_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """Series values from metric-query responses, and the responses that failed.

    A response whose status is not ``success`` (or that does not parse) is
    an error row, not an exception. Values arrive as text and are cast with
    ``try_cast``, so a malformed number becomes NULL.
    """
    parsed = responses.withColumn("_doc", F.from_json(F.col(text_col), ENVELOPE))
    ok = F.coalesce(F.col("_doc.status") == "success", F.lit(False))
    errors = parsed.filter(~ok).select(*[c for c in responses.columns],
                                       F.coalesce(F.col("_doc.error"), F.col("_doc.status"),
                                                  F.lit("unparsable response")).alias("error"))
    series = (parsed.filter(ok)
              .select(*[c for c in responses.columns if c != text_col], F.explode("_doc.data.result").alias("r"))
              .select(*[c for c in responses.columns if c != text_col],
                      F.col("r.metric").alias("labels"),
                      F.timestamp_seconds(F.try_element_at("r.value", F.lit(1)).try_cast("double")).alias("ts"),
                      F.try_element_at("r.value", F.lit(2)).try_cast("double").alias("value")))
    return series, errors


# A number as JSON or text may hold it; words such as NaN are none.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def response_samples(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node samples of stored metric-query responses, and what was rejected with a reason.

    ``responses`` holds ``response_id``, the cluster, ``metric``, ``requested_at`` and the JSON text ``body``.
    A body that is missing, cut off or not a success is rejected whole, otherwise each element by itself.
    """
    kept = [c for c in responses.columns if c != "body"]
    parsed = responses.withColumn("_doc", F.try_parse_json("body"))
    status = F.try_variant_get("_doc", "$.status", "string")
    reason = (F.when(F.col("body").isNull(), "no body").when(F.col("_doc").isNull(), "invalid JSON")
              .when(~status.eqNullSafe(F.lit("success")), F.concat(F.lit("status "), F.coalesce(status, F.lit("missing")))))
    parsed = parsed.withColumn("reason", reason)

    def text(path: str) -> Column:
        return F.trim(F.try_variant_get("_element", path, "string"))

    def number(value: Column) -> Column:
        return F.when(value.rlike(NUMBER), value)

    elements = (parsed.filter("reason is null")
                .select(*kept, F.explode(F.try_variant_get("_doc", "$.data.result", "array<variant>")).alias("_element"))
                .select(*kept, F.to_json("_element").alias("element"),
                        number(text("$.metric.node_id")).try_cast("decimal(38,6)").alias("_node"),
                        number(text("$.value[0]")).try_cast("decimal(38,6)").alias("_at"),
                        number(text("$.value[1]")).try_cast("double").alias("value")))
    whole = F.when(F.col("_node") == F.floor("_node"), F.col("_node").try_cast("bigint"))
    elements = elements.withColumns({"node_id": whole, "reason": (
        F.when(whole.isNull(), "node_id is no integer").when(F.col("_at").isNull(), "time is no number")
        .when(F.col("value").isNull() | (F.abs("value") == float("inf")), "value is no finite number"))})
    samples = elements.filter("reason is null").select(
        *kept, "node_id", F.timestamp_micros((F.col("_at") * 1_000_000).cast("bigint")).alias("ts"), "value")
    rejects = parsed.filter("reason is not null").select(*kept, F.col("body").alias("element"), "reason").unionByName(
        elements.filter("reason is not null").select(*kept, "element", "reason"))
    return samples, rejects
