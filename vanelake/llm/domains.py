"""Soft domain membership from a naive Bayes classifier, in built-in functions only."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.llm.columns import let, store, text_or_empty, extract_words

OTHER_DOMAIN = "other"

# Together these bound the broadcast of a classifier's weights at about 32 MiB.
MAX_DOMAINS = 64
_WORD_BUCKETS = 2**16

# The part of a domain's word frequencies that is taken from all domains, so that none is zero.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Each domain's share of the labelled texts, and their ``log_odds`` by word ``bucket``."""

    priors: Mapping[str, float]
    weights: DataFrame

    @property
    def domains(self) -> list[str]:
        """The domains, in the order of every array of odds or posteriors."""
        return list(self.priors)


def train_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Count the hashed words of each ``domain`` in the column ``text``.

    Rows with a null domain are left out. Beyond the ``MAX_DOMAINS`` largest, domains are learned
    together as ``other``, which is also the only domain if there are no rows.
    """
    known = labelled.select(
        F.col("domain").cast("string"), text_or_empty().alias("text")
    ).dropna()
    largest = (
        known.groupBy("domain")
        .count()
        .orderBy(F.desc("count"), "domain")
        .take(MAX_DOMAINS)
    )
    is_large = F.col("domain").isin([row.domain for row in largest])
    known = known.withColumn(
        "domain", F.when(is_large, F.col("domain")).otherwise(OTHER_DOMAIN)
    )
    sizes = dict(sorted(known.groupBy("domain").count().collect()))
    priors = {name: size / sum(sizes.values()) for name, size in sizes.items()} or {
        OTHER_DOMAIN: 1.0
    }

    per_domain = F.array(*(F.count_if(F.col("domain") == name) for name in priors))
    counts = store(
        known.select("domain", F.explode(extract_words(F.col("text"))).alias("word"))
        .groupBy(_word_bucket())
        .agg(per_domain.alias("counts"), F.count("*").alias("count"))
    )
    sums = counts.agg(*(F.sum(F.col("counts")[k]) for k in range(len(priors)))).first()
    totals = [total or 1 for total in sums]

    def log_odds(k: int) -> Column:
        lift = (F.col("counts")[k] / totals[k]) / (F.col("count") / sum(totals))
        return F.log((1 - _SMOOTHING) * lift + _SMOOTHING)

    odds = F.array(*map(log_odds, range(len(priors))))
    return DomainClassifier(priors, counts.select("bucket", odds.alias("log_odds")))


def compute_domain_posteriors(
    texts: DataFrame, classifier: DomainClassifier, evidence_words: int = 8
) -> DataFrame:
    """For each key ``doc`` of the rows ``(doc, text)``: ``n_rows``, ``n_tokens``, ``posteriors``.

    Tokens are words. All words of a text count, but together as no more than ``evidence_words``
    independent ones, so that a mixed text stays mixed. A text without words has the priors. Words
    are summed up in the task that read them, and only one row for each text is shuffled.
    """
    words = texts.select(
        "doc", F.posexplode_outer(extract_words(F.col("text"))).alias("at", "word")
    )
    sums = (
        F.sum(F.zeroifnull(F.col("log_odds")[k])) for k in range(len(classifier.priors))
    )
    summed = (
        words.select("doc", "at", _word_bucket())
        .join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy("doc")
        .agg(
            F.count_if(F.zeroifnull("at") == 0).alias("n_rows"),
            F.count("at").alias("n_words"),
            F.array(*sums).alias("log_odds"),
        )
    )
    scale = 1 / F.greatest(F.col("n_words") / evidence_words, F.col("n_rows"))
    log_priors = F.lit([math.log(prior) for prior in classifier.priors.values()])
    scores = F.zip_with(
        "log_odds", log_priors, lambda odds, prior: odds * scale + prior
    )
    return summed.select(
        "doc",
        "n_rows",
        F.expr("n_words div n_rows").alias("n_tokens"),
        let(scores, _softmax).alias("posteriors"),
    )


def _word_bucket() -> Column:
    word = F.col("word")
    return F.when(word.isNotNull(), F.pmod(F.hash(word), F.lit(_WORD_BUCKETS))).alias(
        "bucket"
    )


def _softmax(scores: Column) -> Column:
    def normalised(odds: Column) -> Column:
        total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda total: F.transform(odds, lambda value: value / total))

    odds = let(
        F.array_max(scores), lambda top: F.transform(scores, lambda s: F.exp(s - top))
    )
    return let(odds, normalised)
