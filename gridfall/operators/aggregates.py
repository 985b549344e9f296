"""Aggregates of the caller's own over the cells of zones.

An aggregate keeps a state of plain numbers in a NumPy array. States that tasks built from their
own tiles are merged in pairs, in any order, so a zone or a month may have any number of cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gridfall.functions import arrow
from gridfall.operators.tiles import fold_tiles
from gridfall.operators.zonal import ZONE_ID
from gridfall.session import ship_package


@dataclass(frozen=True)
class Aggregate:
    """``start()`` gives an empty state, ``add(state, values)`` takes in valid cell values,
    ``merge(a, b)`` joins two states, and ``finish(state)`` makes the result, an array too."""

    start: Callable[[], np.ndarray]
    add: Callable[[np.ndarray, np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], np.ndarray] = lambda state: state


#: Upper limits of rainfall classes, in mm a day.
RAIN_CLASSES = (0.1, 1.0, 2.5, 5.0, 10.0, 25.0, 50.0)


def histogram(limits: tuple[float, ...]) -> Aggregate:
    """Counts of the values up to each limit and above the one before, and of those above all."""
    bounds = np.array(limits, dtype=np.float64)
    count = lambda values: np.bincount(np.searchsorted(bounds, values, side="left"), minlength=len(bounds) + 1)
    return Aggregate(lambda: np.zeros(len(bounds) + 1), lambda state, values: state + count(values), np.add)


def aggregate_zones(zone_values: DataFrame, aggregate: Aggregate, by: dict[str, Column]) -> DataFrame:
    """``aggregate`` over each zone's valid cells, grouped by the columns ``by``.

    ``zone_values`` comes from :func:`zonal.zone_tile_values`; ``by`` may use its ``layer, zoom, ts,
    tile_col, tile_row``. Returns the zone, the groups and ``result`` (array of doubles). A group
    whose cells have no valid value has the result of an empty state."""
    ship_package(zone_values.sparkSession)
    keys = [*ZONE_ID, *by]
    keyed = zone_values.withColumns(by).select(*keys, "vals")
    types = ", ".join(f"`{k}` {keyed.schema[k].dataType.simpleString()}" for k in keys)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states: dict[tuple, np.ndarray] = {}
            groups = zip(*[batch.column(k).to_pylist() for k in keys])
            for group, values in zip(groups, arrow.numpy_rows(batch.column("vals"))):
                held = states[group] if group in states else aggregate.start()
                states[group] = aggregate.add(held, values[~np.isnan(values)])
            columns = [pa.array([g[i] for g in states], batch.schema.field(k).type) for i, k in enumerate(keys)]
            yield pa.RecordBatch.from_arrays([*columns, arrow.cells_array(list(states.values()))], [*keys, "cells"])

    partial = keyed.mapInArrow(build, f"{types}, cells array<double>")
    merge = lambda held, state: state if held is None else aggregate.merge(held, state)
    return fold_tiles(partial, keys, keys[0], merge, lambda state: [aggregate.finish(state)], ("result",))
