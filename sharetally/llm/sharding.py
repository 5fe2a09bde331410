"""Placement of documents on shards by a permutation-filled lookup table.

The table has a prime number of slots.  Each shard has its own order of
preference over all slots, a permutation given by an offset and a step; the
shards take turns, each claiming its most preferred free slot, until the table
is full.  Shards get equal shares to within one slot, and when a shard joins or
leaves few other slots change hands.

A document goes to the slot of its hashed id.  The table has a fixed size
whatever the number of documents, so it is broadcast and placement is a lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def _permutation(shard: str, slots: int) -> tuple[int, int]:
    """Where a shard's order of preference starts, and its step."""
    digest = hashlib.sha256(shard.encode("utf-8")).digest()
    return int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.  ``slots`` is prime and at
    least the number of shards; shard names are distinct."""
    if not _is_prime(slots) or not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("needs a prime number of slots and distinct shards, no more than slots")
    orders = [_permutation(shard, slots) for shard in shards]
    turns = [0] * len(shards)
    table = [-1] * slots
    free = slots
    while True:
        for shard, (offset, step) in enumerate(orders):
            while table[slot := (offset + turns[shard] * step) % slots] >= 0:
                turns[shard] += 1
            table[slot] = shard
            free -= 1
            if not free:
                return table


def place(documents: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``doc_id, slot, shard`` for every row of ``documents``.

    Placement depends on ``doc_id`` alone: repeated rows go to one shard, and
    rows with a null id to the slot of the null."""
    owner = documents.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    placed = documents.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(owner), "slot").select("doc_id", "slot", "shard")
