"""Helpers on texts shared by the operators."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but a space and these characters.
WHITE_SPACE = "\t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text.

    Splitting at one plain character takes half the time of splitting at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def utf8_size(text: Column) -> Column:
    """Bytes of ``text`` in UTF-8; 0 for null."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("bigint")


def digest_groups(rows: DataFrame, separator: str) -> DataFrame:
    """SHA-256 of the ``value`` strings of each ``key``, joined by ``separator``: columns ``key`` and ``sha256``.

    The rows of a key must follow each other in one partition, in the order to join them in.  They stream through one hash,
    so a key may have any number of rows.
    """
    kind = rows.schema["key"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, key_type = None, None, None
        for batch in batches:
            done, key_type = [], batch.schema.field("key").type
            for other, value in zip(batch["key"].to_pylist(), batch["value"].to_pylist()):
                if state is None or other != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = other, hashlib.sha256(value.encode())
                else:
                    state.update(f"{separator}{value}".encode())
            yield table(done, key_type)
        if state is not None:
            yield table([(key, state.hexdigest())], key_type)

    def table(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())], ["key", "sha256"])

    return rows.select("key", "value").mapInArrow(digests, f"key {kind}, sha256 string")
