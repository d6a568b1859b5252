"""An inventory of the fields in raw response bodies, whatever the flattening reads of them."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Only the kind of a number counts, so numbers of any length are read as one of their kind.
READER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.5, parse_constant=not_json)


def fields_of(body: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON object; none if ``body`` is anything else."""
    try:
        document = READER.decode(body)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(document, dict):
        return set()
    found, todo = set(), list(document.items())
    while todo:
        path, value = todo.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            todo.extend((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            todo.extend((f"{path}[]", inner) for inner in value)
    return found


def field_inventory(responses: DataFrame) -> DataFrame:
    """One row per path and type in the bodies of successful responses.

    Keys are joined by ``.``, with ``[]`` after a key for each list entered.  ``documents`` counts
    the responses with such a value, ``first_date`` and ``last_date`` span their stamps.  Bodies
    that are not one JSON object, or nest too deeply to be read, are ignored.
    """
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for day, body in zip(frame.column(0), frame.column(1)):
                found = fields_of(body.as_py())
                if found:
                    # A lone surrogate, which only an escape can write, has no UTF-8 form.
                    paths, types = zip(*[(path.encode("utf-8", "replace").decode(), kind) for path, kind in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(paths), pa.array(types), pa.array([day.as_py()] * len(paths), pa.date32())],
                        ["path", "type", "day"])

    return (responses.where("status = 200 and body is not null").select(snapshot_date("snapshot_ts").alias("day"), "body")
            .mapInArrow(batches, "path string, type string, day date").groupBy("path", "type")
            .agg(F.count("*").alias("documents"), F.min("day").alias("first_date"), F.max("day").alias("last_date")))
