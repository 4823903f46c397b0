"""Pipeline stages that hold their state in a DataFrame and support MLlib persistence."""

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

# A row of a model's table may be megabytes in size, and Parquet readers decode a whole row group at once.
SMALL_ROW_GROUPS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.table is not None:
            self.instance.table.write.options(**SMALL_ROW_GROUPS).parquet(
                f"{path}/data"
            )


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> Transformer:
        stage = super().load(path)
        if stage.getOrDefault(stage.has_table):
            stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage


class TableBackedStage(Transformer, MLReadable, MLWritable):
    """A stage whose ``table`` is saved as Parquet alongside its parameters, without collecting it to the driver."""

    has_table = Param(
        Params._dummy(), "has_table", "whether a table was saved with the stage"
    )
    table: DataFrame | None = None

    def write(self) -> _Writer:
        return _Writer(self._set(has_table=self.table is not None))

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)
