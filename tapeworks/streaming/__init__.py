"""Streaming jobs that update tables incrementally as data arrives.

Most come as a pair: ``start_..._stream`` starts a stream that owns an output folder, and
``current_...`` reads that folder from any session at any time. A stream processes the available
data and stops, or keeps running when given an interval such as ``every="30 seconds"``. When
restarted on the same folder, it resumes where it left off.

Batches can arrive more than a day late, and some event times are in 1970, so late data is not
dropped. Only ``closed_candles`` uses a watermark, because its consumers cannot handle updates.
"""
