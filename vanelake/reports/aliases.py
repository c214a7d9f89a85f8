"""Alias resolution for the city names used in API requests and responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.text import try_decode_utf8
from vanelake.operators.components import connected_components, with_component
from vanelake.operators.parsing import parse_valid_payloads
from vanelake.storage import materialize


def find_alias_groups(messages: DataFrame) -> DataFrame:
    """Return each label with the size and ``canonical_name`` of its alias group.

    Each message adds an edge between its key and its payload's name, and each connected component
    is a group. The canonical name is the one that the service returns most often.
    """
    edges = materialize(
        parse_valid_payloads(messages, ["name"])
        .groupBy(
            try_decode_utf8("msg_key").alias("a"), F.col("payload.name").alias("b")
        )
        .count()
        .filter((F.col("a") != "") & (F.col("b") != ""))
    )
    endpoints = F.stack(F.lit(2), "a", F.lit(0).cast("long"), "b", "count").alias(
        "label", "answers"
    )
    labels = (
        edges.select(endpoints).groupBy("label").agg(F.sum("answers").alias("answers"))
    )
    members = with_component(labels, "label", connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min_by("label", F.struct(-F.col("answers"), "label")).alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return members.join(groups, "component").select(
        "label", "canonical_name", "group_size"
    )
