"""Declared schemas of the input tables and a validating reader.

Every job reads its inputs through :func:`read_table`, which checks the
declared columns and types on entry and projects to exactly those columns,
so a drifted or truncated delivery fails early with a clear message rather
than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _H, _D = T.StringType(), T.IntegerType(), T.LongType(), T.ShortType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(_D))))

SCHEMAS: dict[str, T.StructType] = {
    # county (5-digit FIPS text) to commuting zone
    "county_zones": _schema(("geoid", _S), ("cz20", _I)),
    "county_names": _schema(("geoid", _S), ("name", _S), ("statefp", _S)),
    "state_codes": _schema(("state_code", _S), ("state", _S), ("state_name", _S)),
    "cities": _schema(("city", _S), ("state_name", _S), ("county_fips", _S), ("population", _L)),
    "county_population": _schema(("geoid", _S), ("year", _I), ("estimate", _L), ("moe", _D)),
    "occupations": _schema(("soc", _S), ("soc2018title", _S), ("entryedlevel", _S)),
    "occupation_industries": _schema(("soc", _S), ("industry", _S)),
    "occupation_groups": _schema(("code", _S), ("group_name", _S)),
    "value_labels": _schema(("variable", _S), ("code", _I), ("label", _S)),
    "zone_shapes": _schema(("cz20", _I), ("geometry", GEOMETRY)),
    "postings": _schema(
        ("county", _I), ("county_name", _S), ("year", _I), ("soc_code", _S),
        ("job_posting_count", _L),
    ),
    "completions": _schema(
        ("unitid", _L), ("instnm", _S), ("year", _I), ("state", _S), ("countycd", _I),
        ("target_ind", _H), ("target_relevant", _H), ("tribal", _H), ("rural", _H),
        ("cip", _I), ("ciptitle", _S), ("awlevel", _H), ("cmplt_tot", _I),
        ("eftotlt1", _I), ("eftotlt21", _I), ("webaddr", _S), ("latitude", _D),
        ("longitud", _D),
    ),
    "session_events": _schema(
        ("session_id", _L), ("worker_id", _I), ("iteration", _I), ("event", _S),
        ("timestamp", _L), ("input_line_number", _I), ("comment", _S),
    ),
}

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(found: T.DataType, wanted: T.DataType) -> bool:
    """True when ``found`` converts to ``wanted`` without loss (integer widening)."""
    a, b = _INTEGRAL_RANK.get(type(found)), _INTEGRAL_RANK.get(type(wanted))
    return a is not None and b is not None and a <= b


def validate(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return it projected to the schema.

    Missing columns and incompatible types raise ``ValueError``; narrower
    integer types are widened; extra columns are dropped.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
            continue
        got = found[field.name]
        if got == field.dataType:
            cols.append(F.col(field.name))
        elif _widens(got, field.dataType):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read one input table from ``root`` and validate its declared schema.

    With ``ordered=True`` the result gains ``ord``, the row's stored position:
    a single long that sorts rows by file, then by position inside the file.
    Jobs that pick "the first row" of a group use it instead of relying on
    partition order, which a shuffle does not keep.
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(root, name))
    if not ordered:
        return validate(raw, schema, name)
    from talentgrid.sources.order import with_stored_order

    with_ord = _schema(*[(f.name, f.dataType) for f in schema.fields], ("ord", _L))
    return validate(with_stored_order(raw), with_ord, name)


class Tables:
    """Lazy accessor for the input tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, ordered: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, ordered=ordered)
