"""User-defined aggregates with map-side partial aggregation.

Spark passes an entire group to a Python aggregate at once. A combiner instead reduces each input partition to small
per-key accumulators and shuffles only those, so a hot key costs little more than any other. Spark first sorts the
partition by key, spilling if needed, so Python holds one Arrow batch at a time regardless of partition size.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from rillway.functions.columns import ColumnOrName, as_column
from rillway.plans.chunks import map_sorted_groups, find_group_starts


class Combiner(ABC):
    """An associative and commutative aggregate. Accumulators are plain Python or NumPy values."""

    result_type: DataType

    @abstractmethod
    def create(self) -> Any:
        """Return an empty accumulator."""

    @abstractmethod
    def add(self, accumulator: Any, *columns: np.ndarray) -> Any:
        """Return the accumulator updated with a batch of rows, one array per argument. Rows with nulls are excluded."""

    @abstractmethod
    def merge(self, first: Any, second: Any) -> Any:
        """Merge two accumulators and return the result."""

    @abstractmethod
    def extract(self, accumulator: Any) -> Any:
        """Return the final result as a value of ``result_type``, or None."""

    def of(self, *arguments: ColumnOrName) -> "CombinerCall":
        return self, arguments


CombinerCall = tuple[Combiner, tuple[ColumnOrName, ...]]


def combine_per_key(
    rows: DataFrame, keys: Sequence[str], **calls: CombinerCall
) -> DataFrame:
    """Run several combiners in one pass and return one row per key. An argument may be a ``side_value``."""
    combiners = {name: combiner for name, (combiner, _) in calls.items()}
    input_names = {
        name: [f"_{name}_{i}" for i in range(len(arguments))]
        for name, (_, arguments) in calls.items()
    }
    arguments = [
        as_column(argument).alias(alias)
        for name, (_, call_arguments) in calls.items()
        for argument, alias in zip(call_arguments, input_names[name], strict=True)
    ]
    keys = list(keys)
    group_keys = keys or ["_everything"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            starts = find_group_starts(table, group_keys)
            partials = table.select(group_keys).take(starts)
            for name, combiner in combiners.items():
                states = map(
                    pickle.dumps,
                    _accumulate_groups(
                        combiner, table.select(input_names[name]).columns, starts
                    ),
                )
                partials = partials.append_column(name, pa.array(states, pa.binary()))
            yield from partials.to_batches()

    def merge_partials(table: pa.Table, starts: np.ndarray) -> pa.Table:
        results = table.select(group_keys).take(starts)
        for name, combiner in combiners.items():
            states = table[name].to_pylist()
            values = [
                _merge_and_extract(combiner, states[start:end])
                for start, end in pairwise([*starts, len(states)])
            ]
            results = results.append_column(
                name, pa.array(values, to_arrow_type(combiner.result_type))
            )
        return results

    input_df = rows.select(*(keys or [F.lit(True).alias("_everything")]), *arguments)
    key_fields = [input_df.schema[key] for key in group_keys]
    partial_schema = StructType(
        key_fields + [StructField(name, BinaryType()) for name in calls]
    )
    partials_df = input_df.sortWithinPartitions(*group_keys).mapInArrow(
        aggregate_partition, partial_schema
    )
    result_schema = StructType(
        key_fields
        + [
            StructField(name, combiner.result_type)
            for name, combiner in combiners.items()
        ]
    )
    return map_sorted_groups(
        partials_df.repartition(*group_keys),
        group_keys,
        [],
        merge_partials,
        result_schema,
    ).drop("_everything")


def register_combiner(spark: SparkSession, name: str, combiner: Combiner) -> None:
    """Register a combiner as SQL aggregate functions.

    ``name(...)`` aggregates a group in one task. For groups that may be large, compute ``name_partial(...)`` grouped
    by the key and a salt, and then ``name_final(partial)`` grouped by the key.
    """

    def accumulate(columns: Sequence[pa.Array]) -> Any:
        return next(_accumulate_groups(combiner, columns, np.array([0])))

    def aggregate_complete(*columns: pa.Array) -> object:
        return combiner.extract(accumulate(columns))

    def aggregate_partial(*columns: pa.Array) -> bytes:
        return pickle.dumps(accumulate(columns))

    def aggregate_final(states: pa.Array) -> object:
        return _merge_and_extract(combiner, states.to_pylist())

    for suffix, function, result_type in (
        ("", aggregate_complete, combiner.result_type),
        ("_partial", aggregate_partial, BinaryType()),
        ("_final", aggregate_final, combiner.result_type),
    ):
        spark.udf.register(name + suffix, F.arrow_udf(function, result_type))


def _accumulate_groups(
    combiner: Combiner,
    columns: Sequence[pa.Array | pa.ChunkedArray],
    starts: np.ndarray,
) -> Iterator[Any]:
    """Yield one accumulator per contiguous group, skipping rows that contain a null."""
    is_valid = np.logical_and.reduce(
        [column.is_valid().to_numpy(zero_copy_only=False) for column in columns]
    )
    arrays = [
        column.filter(is_valid).to_numpy(zero_copy_only=False) for column in columns
    ]
    valid_offsets = np.append(0, np.cumsum(is_valid))
    for start, end in pairwise([*valid_offsets[starts].tolist(), valid_offsets[-1]]):
        accumulator = combiner.create()
        yield (
            combiner.add(accumulator, *[array[start:end] for array in arrays])
            if start < end
            else accumulator
        )


def _merge_and_extract(combiner: Combiner, states: Iterable[bytes]) -> Any:
    return combiner.extract(
        reduce(combiner.merge, map(pickle.loads, states), combiner.create())
    )
