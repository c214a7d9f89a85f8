"""Detect credentials and distinguish copied examples from live secrets by ownership.

A value shared by many unrelated owners is a documentation example. A random-looking value with a
single owner is probably a real credential. Only digests of values are ever shuffled or stored.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.llm.columns import (
    join_document_results,
    document_key,
    let,
    store,
    text_or_empty,
    text_outside_ranges,
)
from vanelake.llm.skew import salted_join


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` holds the secret value and must end the match.

    Matches of a ``base`` pattern are always reported. Other patterns are prone to false positives,
    so their matches are reported only when the value is classified as live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
    # A long string of mixed-case letters and digits, typical of most API keys.
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
        base=False,
    ),
)

# Words and character sequences that commonly mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)

# Minimum distinct characters for a value to look random, capped at half the value's length.
_MIN_DISTINCT_CHARS = 10


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add ``secrets``: each document's findings, sorted by position, then ``SECRET_PATTERNS`` order.

    A finding contains its ``kind``, the value's ``start`` and ``end`` offsets in code points (also
    in bytes), and ``match_start``, the offset of the full match (the key name in an assignment). It
    also contains ``n_owners`` and ``n_repositories``, the distinct counts for its value across all
    of ``docs``, and a ``verdict``:

    - ``example``: the counts reach both ``min_example_owners`` and ``min_example_repositories``;
    - ``placeholder``: the value does not look random;
    - ``live``: the value looks random and has a single owner;
    - ``shared``: the value looks random and has several owners, but is not widely copied.

    ``owner_col`` and ``repository_col`` identify a document's origin; by default each document is
    its own repository, owned by its source. Null counts as one distinct owner or repository.
    Duplicate rows do not affect the counts and get the same findings. Null or empty texts have no
    findings, and long texts are scanned in linear time.
    """
    matches = store(_find_matches(docs, owner_col, repository_col))
    candidates = matches.filter(F.col("digest").isNotNull())
    ownership_counts = (
        candidates.groupBy("digest", "owner", "repository")
        .agg(F.count("*").alias("n_matches"))
        .groupBy("digest", "owner")
        .agg(
            F.sum("n_matches").alias("n_matches"), F.count("*").alias("n_repositories")
        )
        .groupBy("digest")
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    matches_with_counts = salted_join(
        _resolve_match_positions(matches),
        store(ownership_counts),
        "digest",
        "n_matches",
        "doc",
    )

    n_owners = F.col("n_owners")
    is_example = (n_owners >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct(
        F.lit([secret_pattern.name for secret_pattern in SECRET_PATTERNS])[
            F.col("kind")
        ].alias("kind"),
        *("start", "end", "start_byte", "end_byte", "n_owners", "n_repositories"),
        verdict.alias("verdict"),
        "match_start",
    )
    sortable_finding = F.struct("match_start", "kind", finding.alias("finding"))
    sorted_findings = F.sort_array(F.collect_list(sortable_finding))
    is_base = F.lit([secret_pattern.base for secret_pattern in SECRET_PATTERNS])[
        F.col("kind")
    ]
    reported_by_doc = matches_with_counts.filter(is_base | (verdict == "live")).groupBy(
        "doc"
    )
    scanned_docs = join_document_results(
        docs,
        document_key(),
        reported_by_doc.agg(sorted_findings["finding"].alias("secrets")),
    )
    return scanned_docs.withColumn("secrets", F.coalesce("secrets", F.array()))


def redacted(text: Column, secrets: Column, mask: str = "<SECRET>") -> Column:
    """Replace each span of ``text`` covered by findings with ``mask``. Nulls are preserved."""
    unmasked_segments = text_outside_ranges(
        text, secrets["start_byte"], secrets["end_byte"]
    )
    return F.when(F.size(secrets) > 0, F.concat_ws(mask, unmasked_segments)).otherwise(
        text
    )


def _find_matches(docs: DataFrame, owner_col: str, repository_col: str) -> DataFrame:
    """Return one row per match, with its offset from the end of that pattern's previous match."""
    text = text_or_empty()
    matches = F.concat(
        *(
            _extract_pattern_matches(text, secret_pattern)
            for secret_pattern in SECRET_PATTERNS
        )
    )
    doc_matches = docs.select(
        document_key().alias("doc"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        matches.alias("found"),
    )
    # A non-outer explode would add a filter on the array, running the regexes twice per text.
    exploded = doc_matches.select("doc", "owner", "repository", F.inline_outer("found"))
    return exploded.filter(F.col("kind").isNotNull())


def _extract_pattern_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    def build_match_struct(pair: Column, match_index: Column) -> Column:
        consumed_text = F.concat(pair["before"], pair["match"])
        value = pair["match"]
        if secret_pattern.group:
            value = F.regexp_extract(
                value, secret_pattern.pattern, secret_pattern.group
            )
        return F.struct(
            F.lit(SECRET_PATTERNS.index(secret_pattern)).alias("kind"),
            match_index.alias("number"),
            F.length(consumed_text).alias("chars"),
            F.octet_length(consumed_text).alias("bytes"),
            F.length(pair["match"]).alias("match_length"),
            F.length(value).alias("length"),
            F.when(
                F.length(value) >= secret_pattern.min_length,
                F.unhex(F.sha2(value, 256)),
            ).alias("digest"),
            _looks_random(value).alias("looks_random"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split(text, secret_pattern.pattern), 1, F.size(matches))
        preceding_text = F.when(F.size(matches) > 0, gaps).otherwise(matches)
        return F.transform(
            F.arrays_zip(preceding_text.alias("before"), matches.alias("match")),
            build_match_struct,
        )

    return let(
        F.regexp_extract_all(text, F.lit(secret_pattern.pattern), 0), build_match_array
    )


def _looks_random(value: Column) -> Column:
    unused_chars = F.call_function(
        "translate", F.lit(string.printable), value, F.lit("")
    )
    n_distinct_chars = len(string.printable) - F.length(unused_chars)
    has_enough_distinct = n_distinct_chars >= F.least(
        F.length(value) / 2, F.lit(_MIN_DISTINCT_CHARS)
    )
    return (
        has_enough_distinct
        & value.rlike(r"\d|^AKIA")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _resolve_match_positions(matches: DataFrame) -> DataFrame:
    """Convert relative offsets to absolute ones. Values are ASCII, so each character is one byte."""
    cumulative_window = Window.partitionBy("doc", "kind").orderBy("number")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumns(
            {
                "end": F.sum("chars").over(cumulative_window),
                "end_byte": F.sum("bytes").over(cumulative_window),
            }
        )
        .filter(F.col("digest").isNotNull())
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("start_byte", F.col("end_byte") - F.col("length"))
    )
