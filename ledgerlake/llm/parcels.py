"""Small tables packed into one compressed value, to shuffle many short rows cheaply.

A task that has millions of short rows for a few hundred places sends one parcel for each place
instead of one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "place int, kind string, parcel binary"
_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd")


def packed(table: pa.Table, places: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
    """One parcel for each place that has rows."""
    if not len(table):
        return
    order = np.argsort(places, kind="stable")
    table, places = table.take(pa.array(order)).combine_chunks(), places[order]
    edges = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1], [True]]))
    parcels = []
    for a, b in zip(edges, edges[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_OPTIONS) as out:
            out.write_table(table.slice(a, b - a))
        parcels.append(sink.getvalue().to_pybytes())
    yield pa.RecordBatch.from_pydict({
        "place": pa.array(places[edges[:-1]], pa.int32()), "kind": pa.array([kind] * len(parcels), pa.string()), "parcel": pa.array(parcels, pa.binary()),
    })


def opened(parcels: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    """All rows of some parcels."""
    tables = [pa.ipc.open_stream(p).read_all() for p in parcels]
    return pa.concat_tables([schema.empty_table(), *tables]).combine_chunks()
