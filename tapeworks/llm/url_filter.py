"""Classify URLs with allow and block rules, falling back to gradient-boosted trees."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tapeworks.functions.logic import let
from tapeworks.scaling.lookup import Lookup
from tapeworks.session import checkpoint

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Statistics are computed for host suffixes of one and two domain labels.
_SUFFIX_LABEL_COUNTS = (1, 2)
# A suffix's block rate is smoothed towards 0.5, with a prior weight of this many URLs.
_PRIOR_URLS = 10
# URLs are hashed into folds and use out-of-fold statistics to prevent target leakage. Otherwise an
# example's suffix statistics would reveal its label, and the trees would ignore other features.
_NUM_FOLDS = 5
# Hostname keywords that indicate gambling, drug, adult, advertising and link-farm sites.
UNWANTED_WORDS = (
    """ads adserver adult bet bets betting casino escort gambling jackpot payday pills
    poker porn slots spam viagra warez xxx""".split()
)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``blocked`` for each row.

    ``rules`` has ``host``, ``path`` and ``blocked``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule wins; ties go to the longer host, then to
    block rules. Without a match, ``rule`` and ``blocked`` are null. Rules with a null are ignored.

    The host runs from the first "://" to "/", "?" or "#", with ASCII letters lowercased, and the
    path from there to "?" or "#". Both are empty if the URL is null or has no "://".
    """
    host, path = col("host"), col("path")
    urls = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        _extract_url_part(2).alias("path"),
    )
    rule_name = concat(_ascii_lower(host), path)
    priority = struct(
        length(rule_name), length(host), "blocked", rule_name.alias("rule")
    )
    suffix_rules = rules.dropna(subset=["host", "path", "blocked"]).select(
        _ascii_lower(host).alias("suffix"), path.alias("prefix"), priority.alias("rank")
    )
    max_labels = (
        suffix_rules.agg(F.max(_count_matches(col("suffix"), r"\.") + 1)).first()[0]
        or 1
    )
    suffixes = [
        substring_index(host, ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    url_suffixes = urls.select(host, path, explode(array(*suffixes)).alias("suffix"))
    candidates = Lookup(suffix_rules, ["suffix"]).join(url_suffixes, spread_by="path")
    best_matches = (
        candidates.filter(path.startswith(col("prefix")))
        .groupBy(host, path)
        .agg(F.max("rank").alias("rank"))
        .select(host, path, "rank.rule", "rank.blocked")
    )
    return Lookup(best_matches, ["host", "path"]).join(
        urls, "left", spread_by="page_id"
    )


def label_by_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weak labels: a ``url`` is ``blocked`` if any word in its host is in ``words``."""
    is_unwanted = arrays_overlap(split(_extract_host(), "[^a-z]+"), lit(list(words)))
    return pages.select("url", is_unwanted.alias("blocked"))


class UrlModel:
    """Gradient-boosted trees on lexical and suffix features, fitted to ``url`` and ``blocked``.

    Suffix statistics cover all labelled URLs. The trees are trained on at most ``sample_size`` of
    them, sampled by hash and weighted to balance the classes. Examples are deduplicated, and those
    with a null label are dropped. Without a blocked example, every URL scores 0.
    """

    def __init__(
        self,
        labelled: DataFrame,
        sample_size: int = 50_000,
        n_trees: int = 12,
        depth: int = 4,
    ) -> None:
        examples = checkpoint(
            labelled.select("url", "blocked").dropna(subset="blocked").distinct()
        )
        self._statistics = [
            _suffix_statistics(examples, n_labels) for n_labels in _SUFFIX_LABEL_COUNTS
        ]
        sort_keys = [xxhash64("url"), "url", "blocked"]
        sample = self._with_features(examples.orderBy(*sort_keys).limit(sample_size))
        sample = checkpoint(
            sample.coalesce(1)
            .sortWithinPartitions(*sort_keys)
            .select("features", col("blocked").cast("double").alias("label"))
        )
        n_blocked, total = sample.agg(count_if(col("label") == 1), count("*")).first()
        class_size = when(col("label") == 1, n_blocked).otherwise(total - n_blocked)
        weighted = sample.withColumn("weight", total / (2 * class_size))
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0
        )
        self._trees = (
            classifier.setWeightCol("weight").fit(weighted) if n_blocked else None
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that the row's ``url`` should be blocked."""
        if self._trees is None:
            return df.withColumn("block_score", lit(0.0))
        packed = df.drop("block_score").select(struct("*").alias("row"), "url")
        scored = self._trees.transform(self._with_features(packed))
        return scored.select(
            "row.*", vector_to_array("probability")[1].alias("block_score")
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        features = list(lexical_features().values())
        for n_labels, statistics in zip(_SUFFIX_LABEL_COUNTS, self._statistics):
            df = statistics.join(
                df.withColumn("suffix", _suffix(n_labels)), "left", "url"
            )
            n_seen, n_blocked = (
                zeroifnull(get(f"{name}_{n_labels}", _fold()))
                for name in ("seen", "blocked")
            )
            features += [
                log1p(n_seen),
                (n_blocked + _PRIOR_URLS / 2) / (n_seen + _PRIOR_URLS),
            ]
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features))
        )
        return df.withColumn("features", vector)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The verdict (allow or block) comes from the matching rule, or otherwise from a ``UrlModel``
    trained on ``labelled``. By default the model is trained on weak labels from ``label_by_words``
    and generalizes to unwanted sites without a listed keyword. Rules are not used for training,
    because they carry no information about the unmatched URLs that the model has to classify.

    URLs are never truncated, and a null URL is treated as empty. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    model = UrlModel(label_by_words(pages) if labelled is None else labelled)
    scored = model.score(apply_rules(pages, rules))
    is_blocked = coalesce("blocked", col("block_score") >= threshold)
    verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored.select("page_id", "host", "path", "rule", verdict, "block_score")


def lexical_features() -> dict[str, Column]:
    """Return the lexical features of ``url``, keyed by name. The values are never null."""
    url, host = _url_or_empty(), _extract_host()
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "first_label_length": length(substring_index(host, ".", 1)),
        "host_depth": _count_matches(host, "[^.]+"),
        "host_hyphens": _count_matches(host, "-"),
        "path_depth": _count_matches(_extract_url_part(2), "[^/]+"),
        "digit_ratio": _count_matches(url, r"\d") / greatest(length(url), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "query_length": length(query),
    }


def _suffix_statistics(examples: DataFrame, n_labels: int) -> Lookup:
    """Compute out-of-fold counts of total and blocked examples for each suffix and fold."""

    def count_out_of_fold(condition: Column) -> Column:
        return array(
            *(count_if(condition & (_fold() != fold)) for fold in range(_NUM_FOLDS))
        )

    counts = examples.groupBy(_suffix(n_labels).alias("suffix")).agg(
        count_out_of_fold(lit(True)).alias(f"seen_{n_labels}"),
        count_out_of_fold(col("blocked")).alias(f"blocked_{n_labels}"),
    )
    return Lookup(counts, ["suffix"])


def _fold() -> Column:
    return pmod(F.hash(_url_or_empty()), _NUM_FOLDS)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def compute_entropy(value: Column) -> Column:
        probabilities = transform(
            array_remove(array_distinct(split(value, "")), ""),
            lambda character: 1 - length(replace(value, character)) / length(value),
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(text, compute_entropy)


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(_url_or_empty(), _URL_PARTS_PATTERN, group)


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _suffix(n_labels: int) -> Column:
    return substring_index(_extract_host(), ".", -n_labels)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
