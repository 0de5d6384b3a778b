"""Tables partitioned by hour or day, which give a streaming job unbounded lookback without keeping state."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflife import files
from shelflife.session import create_local_df


class PeriodPartitionedTable:
    """An append-only Parquet table partitioned by ``period_expr``, an integer-valued SQL expression.

    A batch replayed after a restart appends its rows again, so readers must tolerate duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, period_expr: str
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._period = f"{period_expr} AS period"

    def folder(self, period: int) -> str:
        return f"{self.path}/period={period}"

    def stored_periods(self) -> list[int]:
        names = files.list_child_names(self.spark, self.path)
        return [
            int(name.removeprefix("period="))
            for name in names
            if name.startswith("period=")
        ]

    def periods_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct periods in ``df``. The result size depends on the time span, not the row count."""
        return [
            period for (period,) in df.selectExpr(self._period).distinct().collect()
        ]

    def append(self, df: DataFrame) -> None:
        rebalanced_df = df.selectExpr(*self.schema.names, self._period).hint(
            "rebalance", "period"
        )
        rebalanced_df.write.mode("append").partitionBy("period").parquet(self.path)

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the given periods without listing the files of any other partition."""
        partition_dirs = list(
            map(self.folder, set(periods).intersection(self.stored_periods()))
        )
        if not partition_dirs:
            return create_local_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*partition_dirs)
