"""Per-key state machines on streams, with the step function of the batch form."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eddy.session import ship_package

_STATE = T.StructType([T.StructField("blob", T.BinaryType())])


def state_machine_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                         step: Callable[[Any, dict], tuple[Any, list[dict]]], initial: Callable[[], Any],
                         schema: T.StructType) -> DataFrame:
    """Streaming form of :func:`eddy.operators.udfs.run_state_machine`.

    Each micro-batch's rows of a key are sorted by ``order`` and folded from
    the key's stored state; the state (any picklable value) is kept in the
    state store and survives restarts through the checkpoint.  Order across
    micro-batches is the source's.
    """
    ship_package(stream.sparkSession)
    names = schema.fieldNames()

    def run(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
        current = pickle.loads(state.get[0]) if state.exists else initial()
        rows: list[dict] = []
        for rec in pdf.to_dict("records"):
            current, emitted = step(current, rec)
            rows.extend(emitted)
        state.update((pickle.dumps(current),))
        yield pd.DataFrame(rows, columns=names)

    return stream.groupBy(*keys).applyInPandasWithState(run, schema, _STATE, "append", GroupStateTimeout.NoTimeout)
