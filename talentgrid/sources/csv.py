"""CSV inputs with a header row, read under a declared schema.

Both an empty field and the text ``NA`` mean a missing value, as in the
hand-maintained lookup files this library accepts in place of Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.sources.tables import SCHEMAS, validate


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, na: str = "NA") -> DataFrame:
    """Rows of the CSV file(s) at ``path``; ``schema`` is a StructType or an input table name.

    Malformed rows fail the read rather than silently turning into NULLs.
    """
    struct = SCHEMAS[schema] if isinstance(schema, str) else schema
    df = (spark.read.schema(struct).option("header", True).option("nullValue", na)
          .option("mode", "FAILFAST").option("escape", '"').csv(path))
    blank_as_null = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                     if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in struct.fields]
    return validate(df.select(*blank_as_null), struct, f"csv {path}")
