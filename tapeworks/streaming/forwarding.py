"""Forward messages to a downstream consumer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeworks.streaming.loads import FRAME_DEDUPLICATOR, LoadHandler


def forward_messages(
    messages: DataFrame, folder: str, consumer: LoadHandler, every: str | None = None
) -> StreamingQuery:
    """Call ``consumer(messages, load_id)`` with each batch's new messages, unchanged.

    Duplicate messages are delivered once. If the consumer raises, the query stops and replays the
    same messages with the same ``load_id`` on restart. An idempotent consumer that skips completed
    IDs, such as ``Table.append``, therefore processes each message exactly once.
    """
    return FRAME_DEDUPLICATOR.for_each_load(messages, folder, consumer, every)


def show_on_console(messages: DataFrame, load_id: int) -> None:
    """Print the first rows of each batch. Use as a consumer to inspect a feed."""
    print(f"load {load_id}")
    messages.show(truncate=False)
