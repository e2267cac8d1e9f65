"""Build training examples from the id triples mined by ``hard_negatives``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    posexplode,
    size,
    sort_array,
    struct,
)

from tapeworks.scaling.lookup import Lookup, salted_join
from tapeworks.storage.scratch import stage

_PAIR_KEY = ["anchor_id", "positive_id"]


def build_training_examples(
    triples: DataFrame, items: DataFrame, content_col: str
) -> DataFrame:
    """Return one row per anchor-positive pair, with the content of the pair and its negatives.

    ``items`` has ``vec_id`` and the column named by ``content_col``, such as a text or a vector.
    Returns ``anchor_id``, ``positive_id``, ``negative_ids`` sorted by rank, and the corresponding
    content in ``anchor``, ``positive`` and ``negatives``. Only content referenced by a triple is
    shuffled, and the join is salted to handle skew from negatives shared by many anchors.

    Content is never truncated and is null for a missing item. Duplicate item ids resolve to the
    minimum non-null content. Triples are deduplicated, and rank ties go to the smaller id. Triples
    containing a null are ignored, as are other columns. Without triples, the result is empty.
    """
    negative_ids = sort_array(collect_set(struct("rank", "negative_id")))["negative_id"]
    pairs = (
        triples.select(*_PAIR_KEY, "rank", "negative_id").dropna().groupBy(*_PAIR_KEY)
    )
    id_lists = pairs.agg(concat(array(*_PAIR_KEY), negative_ids).alias("ids"))
    members = stage(
        id_lists.select(*_PAIR_KEY, posexplode("ids").alias("place", "vec_id"))
    )

    referenced_ids = Lookup(members.select("vec_id").distinct(), ["vec_id"])
    all_items = items.select("vec_id", col(content_col).alias("content"))
    referenced_items = referenced_ids.join(all_items, "left_semi", spread_by="content")
    contents = referenced_items.groupBy("vec_id").agg(F.min("content").alias("content"))

    joined = salted_join(members, contents, ["vec_id"], "left", spread_by="anchor_id")
    sorted_members = sort_array(collect_list(struct("place", "vec_id", "content")))
    negatives = F.slice("members", 3, size("members"))
    examples = joined.groupBy(*_PAIR_KEY).agg(sorted_members.alias("members"))
    return examples.select(
        *_PAIR_KEY,
        negatives["vec_id"].alias("negative_ids"),
        col("members")[0]["content"].alias("anchor"),
        col("members")[1]["content"].alias("positive"),
        negatives["content"].alias("negatives"),
    )
