"""DataFrame and schema utilities."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from eventfold.errors import SchemaMismatch


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of configuration rows whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, partition_col: str | Column) -> list:
    """Collect a column's distinct non-null values in ascending order.

    Intended for low-cardinality columns such as partition keys.
    """
    return sorted(
        value for (value,) in df.select(partition_col).dropna().distinct().collect()
    )


def require_same_columns(
    actual_schema: StructType,
    expected_schema: StructType,
    label: str,
    allow_more: bool = False,
) -> None:
    """Raise `SchemaMismatch` listing all missing fields, unexpected fields and type mismatches.

    Nested fields are checked and field order is ignored. `allow_more` permits extra fields.
    """
    actual = dict(_leaf_fields(actual_schema))
    expected = dict(_leaf_fields(expected_schema))
    errors = [
        f"missing {path} {dtype}"
        for path, dtype in expected.items()
        if path not in actual
    ]
    for path, dtype in actual.items():
        if path not in expected and not allow_more:
            errors.append(f"unexpected {path} {dtype}")
        elif dtype != expected.get(path, dtype):
            errors.append(f"{path} is {dtype}, expected {expected[path]}")
    if errors:
        raise SchemaMismatch(f"rows do not fit {label}: {'; '.join(errors)}")


def _leaf_fields(dtype: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _leaf_fields(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(dtype, ArrayType):
        yield from _leaf_fields(dtype.elementType, f"{path}[]")
    else:
        yield path, dtype.simpleString()
