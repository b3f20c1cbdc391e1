"""Declared schemas of the raw inputs and a reader that applies them.

Inputs are read as Parquet with the declared schema handed to the reader, so
no job is spent inferring it from file footers and columns are matched *by
name*. The Parquet reader widens compatible physical types itself (an INT32
count read as BIGINT, a FLOAT as DOUBLE) and fails loudly on incompatible
ones instead of guessing. A column missing from a file reads as null, as
Spark does for any declared schema; the data checks (the weekly-report
quarantine, the donor audit, the allocation balance check) surface the
rows that become unusable. Codes such as area and sector codes stay strings:
'01000' must keep its leading zero and '31-33' is not a number.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "ARRAY<DOUBLE>": T.ArrayType(T.DoubleType()),
}


def _schema(ddl: str) -> T.StructType:
    """Schema from 'name TYPE, ...' text (flat schemas only, no session needed)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    # weekly totals reported by every geography
    "weekly_claims": _schema(
        "st STRING, rptdate STRING, c1 INT, c3 BIGINT, c4 BIGINT, c5 BIGINT, "
        "c7 BIGINT, c8 BIGINT, c18 BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    # one later week keyed by geography name
    "advance_release": _schema(
        "STATE STRING, initialclaims_may23 BIGINT, PUA_claimsmay28 BIGINT, PUAclaims_may9 BIGINT"
    ),
    # second-programme counts, one column per week
    "pua_release": _schema("STATE STRING, may2_pua_claims BIGINT, may9_pua_claims BIGINT"),
    # claims by sector from the geographies that report detail
    "donor_claims": _schema(
        "stateabb STRING, statename STRING, statefips INT, sector STRING, sectorname STRING, "
        "endweek DATE, ic DOUBLE, ic_share_sumic DOUBLE, ic_headline DOUBLE, emp DOUBLE, "
        "ic_share_emp DOUBLE, emp_state_total DOUBLE"
    ),
    # employment by area and sector
    "area_employment": _schema("area_fips STRING, industry_code STRING, emp DOUBLE"),
    # geography code list, one row per county
    "geo_codes": _schema(
        "state STRING, state_code STRING, state_name STRING, county_code STRING, county_name STRING"
    ),
    # survey microdata, one row per respondent
    "survey_persons": _schema(
        "person_id BIGINT, h_seq BIGINT, pulineno INT, gestfips INT, prpertyp INT, a_age INT, "
        "a_sex INT, industry INT, clwk INT, hi INT, marsupwt DOUBLE"
    ),
    # sampling cluster of each survey household
    "survey_households": _schema("h_seq BIGINT, cluster_id BIGINT"),
    # replicate weight factors of each sampling cluster
    "survey_clusters": _schema("cluster_id BIGINT, factors ARRAY<DOUBLE>"),
    # monthly employment by area, sector and quarter
    "employment_quarters": _schema(
        "area_fips STRING, industry_code STRING, year INT, quarter INT, month1 BIGINT, month2 BIGINT, month3 BIGINT"
    ),
    # quarter that each donor states for its employment figures
    "donor_employment_periods": _schema("stateabb STRING, sector STRING, year INT, quarter INT"),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet").select(schema.fieldNames())


@dataclass(frozen=True)
class ClaimsInputs:
    """The raw tables of one run, read lazily from a folder of Parquet files."""

    weekly_claims: DataFrame
    advance_release: DataFrame
    pua_release: DataFrame
    donor_claims: DataFrame
    area_employment: DataFrame
    geo_codes: DataFrame
    survey_persons: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ClaimsInputs:
        return cls(**{f.name: read_table(spark, folder, f.name) for f in fields(cls)})


class FolderInputs:
    """The raw tables of one run in a folder, each read the first time it is used.

    Offers the same attributes as ``ClaimsInputs``; a query that needs two
    of the tables never opens the others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = self._read(name)
        setattr(self, name, table)
        return table

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of table ``name`` (header row; empty fields are missing, and so is ``NA`` in number columns).

    Every field is read as text and then converted by column name with
    ``try_cast``, so a malformed number becomes null instead of failing the
    job, and codes keep their leading zeros. Text stays as it is: a geography may be abbreviated NA.
    A column that the file lacks reads as null.
    """
    schema = SCHEMAS[name]
    text = spark.read.option("header", "true").option("quote", '"').option("escape", '"').option("inferSchema", "false").csv(path)
    text = text.withColumns({f.name: F.lit(None).cast("string") for f in schema.fields if f.name not in text.columns})
    return text.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


class CsvInputs(FolderInputs):
    """The raw tables of one run as CSV files ``{folder}/{name}.csv``, but for the survey, which is Parquet in ``survey_folder``."""

    def __init__(self, spark: SparkSession, folder: str, survey_folder: str):
        super().__init__(spark, folder)
        self._survey_folder = survey_folder

    def _read(self, name: str) -> DataFrame:
        if name.startswith("survey_"):
            return read_table(self._spark, self._survey_folder, name)
        return read_csv_table(self._spark, f"{self._folder}/{name}.csv", name)
