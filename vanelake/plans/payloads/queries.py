"""Queries that profile the topic's payloads and detect drift from the declared schema."""

from pyspark.sql import DataFrame, SparkSession

from vanelake.jobs.sampling import sample_payloads, write_samples
from vanelake.operators.inference import infer_paths
from vanelake.operators.parsing import (
    classify_messages,
    flatten_payloads,
    parse_json_objects,
    split_valid,
)
from vanelake.plans.workspace import Workspace
from vanelake.reports.payloads import error_summary, schema_drift, undeclared_fields
from vanelake.sources import datasets
from vanelake.storage import materialize


def flatten_full_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each payload into one column per leaf field of the declared schema."""
    return flatten_payloads(datasets.read_messages(spark, data_dir))


def extract_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the gust, precipitation, UV and alert fields that the declared schema omits."""
    return undeclared_fields(datasets.read_messages(spark, data_dir))


def crawl_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for all payloads, returned as field paths and types."""
    return infer_paths(parse_json_objects(datasets.read_messages(spark, data_dir)))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's JSON types, when they were first seen and whether it is declared."""
    return schema_drift(datasets.read_messages(spark, data_dir))


def conversion_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the messages that the raw sink rejects by reason, with an example of each."""
    _, dead_letters = split_valid(
        classify_messages(datasets.read_messages(spark, data_dir))
    )
    return error_summary(dead_letters)


def sample_payloads_per_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample 20 payloads uniformly per key and also write them to ``output_dir`` as JSON files."""
    samples = materialize(sample_payloads(datasets.read_messages(spark, data_dir)))
    write_samples(samples, output_dir or Workspace(spark).path("samples"))
    return samples
