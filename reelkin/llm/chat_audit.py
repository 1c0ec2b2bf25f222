"""Digest-based round-trip validation of formatted conversations.

Formatting always uses built-in Spark functions, as does hashing for regular conversations. However,
Spark can only hash a value that is fully in memory. Oversized conversations are therefore formatted and
parsed in segments across tasks, and only their two hashes are computed by streaming over the segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm import chat
from reelkin.llm.tasks import Batches, map_partitions
from reelkin.operators.joins import spread
from reelkin.sources.scratch import materialize


def _hash_conversations(parts: Batches) -> Iterator[list]:
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch)) for batch in parts
    )
    for conv_id, segments in groupby(rows, itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        for _, transcript, trained_text in segments:
            turns_hash.update(transcript)
            loss_hash.update(trained_text)
        yield [[conv_id], [turns_hash.hexdigest()], [loss_hash.hexdigest()]]


def _compute_streaming_digests(segments: DataFrame) -> DataFrame:
    """Compute `chat.conversation_digests` incrementally, without loading a whole conversation into memory."""
    parsed = materialize(chat.parse_segments(segments))
    ordered = spread(parsed, "conv_id").sortWithinPartitions("conv_id", "segment")
    texts = ordered.selectExpr(
        "conv_id", "binary(transcript) AS transcript", "binary(trained) AS trained"
    )
    id_type = segments.schema["conv_id"].dataType.simpleString()
    digests = map_partitions(
        texts, _hash_conversations, f"conv_id {id_type}, turns string, loss string"
    )
    combined = parsed.unionByName(digests, allowMissingColumns=True)
    return chat.aggregate_by_conversation(combined, F.max("turns"), F.max("loss"))


def round_trip_digests(messages: DataFrame) -> DataFrame:
    """Format materialized ``conv_id, turn, role, parts`` rows and return their `chat.conversation_digests`.

    Regular conversations are shuffled once for both steps. Nulls, ties, duplicate rows and extra columns
    are handled as in `chat.format_conversations`. Empty input produces no rows.
    """
    return (
        chat.build_formatted_layout(messages)
        .map(chat.conversation_digests, _compute_streaming_digests)
        .rows
    )
