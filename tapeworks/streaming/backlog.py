"""Split a large backlog of landed frames into segments, in chunks of bounded size.

Frames are unordered across files, so messages cannot be numbered until all files have been read.
Processed as a single load, the entire backlog would be retried after a failure. Instead, it is
processed in two phases:

1. Stage each chunk's new messages unchanged.
2. Build a bitmap rank index over all their sequence numbers, with one row per 64 numbers. Each
   chunk then looks up its message numbers in the index and is committed independently.

A failure in either phase retries only one chunk. The output folder is the same as that of
``start_segments_stream``, which can take over once a run has finished.
"""

from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from tapeworks.functions.numbers import bit_mask, bitmap_word_index, count_bits_below
from tapeworks.operators.frames import text_frames
from tapeworks.operators.subscriptions import Subscriptions
from tapeworks.schemas import FEED_KEY
from tapeworks.session import checkpoint
from tapeworks.sinks.stores import raw_store
from tapeworks.storage.folder import OwnFolder
from tapeworks.storage.parts import Parts
from tapeworks.storage.table import scan_parts
from tapeworks.streaming.loads import FRAME_DEDUPLICATOR
from tapeworks.streaming.segments import MessageCounter, assign_segments


def process_backlog(
    frames: DataFrame, subscriptions: Subscriptions, folder: str
) -> None:
    """Store every landed message with its segment, regardless of load boundaries."""
    spark = frames.sparkSession
    store = raw_store(spark, folder)
    counter = MessageCounter(spark, folder)
    chunks, ranks = (
        Parts(spark, f"{folder}/backlog/{name}") for name in ("pieces", "ranks")
    )
    staging_folders: dict[int, OwnFolder] = {}

    def stage_chunk(messages: DataFrame, load_id: int) -> None:
        if load_id >= max(chunks.next_load(), store.parts.next_load()):
            staging_folders[load_id] = chunks.add(
                messages.write.parquet, messages.schema, load_id, load_id
            )

    FRAME_DEDUPLICATOR.for_each_load(
        text_frames(frames), folder, stage_chunk
    ).awaitTermination()

    next_load_id = store.parts.next_load()
    pending = list(
        takewhile(lambda chunk: chunk.last >= next_load_id, chunks.current())
    )
    while pending:
        load_id, schema = pending[-1].last, chunks.schema(pending[-1])
        if ranks.next_load() <= load_id:
            ranked_words = _rank_bitmap_words(
                scan_parts(spark, pending, schema), counter, load_id
            )
            ranks.add(
                ranked_words.write.parquet,
                ranked_words.schema,
                load_id,
                pending[0].last,
            )
        messages, rank_part = scan_parts(spark, [pending.pop()], schema), ranks.newest()
        numbered = _assign_message_numbers(
            messages, scan_parts(spark, [rank_part], ranks.schema(rank_part))
        )
        counter.count(messages, load_id)
        store.append(assign_segments(numbered, subscriptions), load_id)
        if load_id in staging_folders:
            staging_folders.pop(load_id).remove()


def _rank_bitmap_words(
    messages: DataFrame, counter: MessageCounter, load_id: int
) -> DataFrame:
    """Return each ``word`` of a feed's sequence bitmap, with its first message's ``message_no``."""
    grouped = messages.groupBy(*FEED_KEY, bitmap_word_index("seq").alias("word"))
    bitmaps = grouped.agg(
        F.min("seq").alias("seq"), bit_or(bit_mask("seq")).alias("bits")
    )
    return counter.number(checkpoint(bitmaps), load_id, size=bit_count("bits")).drop(
        "seq"
    )


def _assign_message_numbers(messages: DataFrame, ranked_words: DataFrame) -> DataFrame:
    message_no = (col("message_no") + count_bits_below("bits", "seq")).alias(
        "message_no"
    )
    joined = messages.withColumn("word", bitmap_word_index("seq")).join(
        ranked_words, [*FEED_KEY, "word"]
    )
    return joined.select(*messages.columns, message_no)
