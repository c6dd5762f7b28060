"""Run user-supplied, read-only SQL against the registered datasets.

Validation rejects DML and DDL statements, and queries that could have the same effects by running a script or a Java
method. A query can still read any path the session can, so data access depends on the session's permissions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.operators.frames import unique_names
from varve.operators.ranking import top
from varve.scratch import checkpoint

DEFAULT_ROW_CAP = 1_000
MAX_ROW_CAP = 100_000
MAX_SQL_LENGTH = 100_000

# Spark's plan nodes for TRANSFORM ... USING, and for reflect, java_method and try_reflect.
_EXTERNAL_CODE_NODES = {"ScriptTransformation", "CallMethodViaReflection", "TryReflect"}
_METADATA_COLUMNS = ("row_no", "truncated")


@dataclass(frozen=True)
class QueryResult:
    """A query's `columns` as (name, type) pairs, and its `rows` with `row_no` and `truncated` columns appended.

    Duplicate column names in `rows` get a numeric suffix, as in `id`, `id_2`.
    """

    columns: list[tuple[str, str]]
    rows: DataFrame


def run_query(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    max_rows: int = DEFAULT_ROW_CAP,
) -> QueryResult:
    """Run a single query and return up to `max_rows` rows, preserving order. `:name` markers bind to `parameters`."""
    if not 1 <= max_rows <= MAX_ROW_CAP:
        raise InvalidRequestError(f"The row cap must be from 1 to {MAX_ROW_CAP}.")
    if not sql.strip() or len(sql) > MAX_SQL_LENGTH:
        raise InvalidRequestError(
            f"The query must have 1 to {MAX_SQL_LENGTH} characters."
        )
    sql_args = dict(parameters or {})
    try:
        # Spark executes commands eagerly, so validate with DESCRIBE QUERY, which accepts only a single query.
        schema_rows = spark.sql(f"DESCRIBE QUERY {sql}", args=sql_args).collect()
    except AnalysisException as error:
        raise InvalidRequestError(
            f"Not a single valid read-only query: {error.getMessage()}"
        ) from error
    columns = [(column.col_name, column.data_type) for column in schema_rows]
    query_df = spark.sql(sql, args=sql_args)
    if not _EXTERNAL_CODE_NODES.isdisjoint(_plan_nodes(query_df)):
        raise InvalidRequestError(
            "Not a read-only query: it runs a script or calls a Java method."
        )

    # Fetch one extra row to detect truncation.
    temp_names = [f"_{index}" for index in range(len(columns))]
    limited_df = query_df.limit(max_rows + 1).toDF(*temp_names)
    indexed_df = limited_df.withColumn("arrival", F.monotonically_increasing_id())
    ranked_df = checkpoint(top(indexed_df, ["arrival"], max_rows + 1, "row_no"))
    result_df = ranked_df.filter(F.col("row_no") <= max_rows).select(
        *temp_names, "row_no", F.lit(ranked_df.count() > max_rows)
    )
    return QueryResult(
        columns,
        result_df.toDF(
            *unique_names((name for name, _ in columns), taken=_METADATA_COLUMNS),
            *_METADATA_COLUMNS,
        ),
    )


def _plan_nodes(df: DataFrame) -> Iterator[str]:
    """Yield the node name of every operator and expression in the analyzed plan.

    Views and subqueries are resolved but not executed.
    """
    # Entries are (node, is_operator) pairs, since operators have expressions in addition to children.
    stack = [(df._jdf.queryExecution().analyzed(), True)]
    while stack:
        node, is_operator = stack.pop()
        yield node.nodeName()
        nested_nodes = (
            [(node.expressions(), False), (node.subqueries(), True)]
            if is_operator
            else []
        )
        for nodes, are_operators in ((node.children(), is_operator), *nested_nodes):
            stack += [
                (nodes.apply(index), are_operators) for index in range(nodes.size())
            ]
