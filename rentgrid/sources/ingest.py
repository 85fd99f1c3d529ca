"""Loading raw neighborhood files into collections.

Each collection is written with overwrite semantics, so rerunning an import
replaces it instead of appending a second copy. Lookup collections must have
a present, unique ``_id`` per document; the check is one aggregation and
runs before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid import schemas
from rentgrid.functions.columns import snapshot_date
from rentgrid.operators.incidents import unify_count_spellings
from rentgrid.sources.sinks import replace_together, write_parquet_replacing
from rentgrid.sources.tables import scan_collection, table_path


class DocumentIdError(ValueError):
    """A collection has a document without ``_id`` or two documents with the same ``_id``."""


def check_document_ids(df: DataFrame, collection: str, id_col: str = "_id") -> None:
    """Raises :class:`DocumentIdError` unless every row has a distinct, non-NULL id."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count(id_col).alias("with_id"),
                   F.countDistinct(id_col).alias("distinct_ids")).first()
    if stats["with_id"] != stats["rows"]:
        raise DocumentIdError(f"{collection}: {stats['rows'] - stats['with_id']} documents without {id_col}")
    if stats["distinct_ids"] != stats["with_id"]:
        raise DocumentIdError(f"{collection}: {stats['with_id'] - stats['distinct_ids']} repeated {id_col} values")


def ingest_lookups(rent_lookup: DataFrame, income_lookup: DataFrame, target: str) -> None:
    """Checks both lookups, then writes them as ``target/rent_lookup`` and
    ``target/income_lookup``. Nothing is written if either check fails."""
    check_document_ids(rent_lookup, "rent_lookup")
    check_document_ids(income_lookup, "income_lookup")
    write_parquet_replacing(rent_lookup, f"{target}/rent_lookup")
    write_parquet_replacing(income_lookup, f"{target}/income_lookup")


def ingest_income_documents(docs: DataFrame, target: str) -> None:
    """Writes the income documents, series copied element by element in (year, pop, RFD) order."""
    entry = schemas.INCOME_ENTRY
    info = F.transform("info", lambda e: F.struct(*[e[f.name].cast(f.dataType).alias(f.name) for f in entry]))
    out = docs.select(F.col("_id").alias("doc_id"), F.col("neigh_name").alias("name"),
                      "district_id", "district_name", info.alias("info"))
    write_parquet_replacing(out, f"{target}/income_opendata")


# Declared schema of each collection loaded from a JSON file of that name.
JSON_COLLECTIONS = {
    "rent_lookup": schemas.RENT_LOOKUP,
    "income_lookup": schemas.INCOME_LOOKUP,
    "income_opendata": schemas.INCOME_OPENDATA,
}


def ingest_json_collections(spark: SparkSession, paths: dict[str, str], target: str,
                            multi_line: bool = False) -> None:
    """Loads each JSON file into a collection named after it (``paths`` maps a
    collection name to its file or folder), with the collection's declared
    schema; lookups are checked for present, unique ids before anything is
    written, and every collection replaces an earlier copy."""
    frames = {}
    for name, path in paths.items():
        if name not in JSON_COLLECTIONS:
            raise ValueError(f"no declared schema for collection {name}")
        frames[name] = spark.read.schema(JSON_COLLECTIONS[name]).option("multiLine", str(multi_line).lower()).json(path)
    for name, df in frames.items():
        if name.endswith("_lookup"):
            check_document_ids(df, name)
    for name, df in frames.items():
        write_parquet_replacing(df, f"{target}/{name}")


def ingest_incidents(incidents: DataFrame, target: str) -> None:
    """Writes one incident collection with the spaced count under a single name."""
    write_parquet_replacing(unify_count_spellings(incidents), f"{target}/incidents")


# Raw JSON field names of the spaced incident layout and their collection names.
SPACED_FIELD_NAMES = {
    "Codi Incident": "CodiIncident",
    "Descripcio Incident": "DescripcioIncident",
    "Codi Districte": "CodiDistricte",
    "Codi Barri": "CodiBarri",
    "Nom barri": "NomBarri",
    "NK Any": "NKAny",
    "Mes any": "MesAny",
    "Numero d'incidents GUB": "NumeroDIncidentsGUB",
    "Número d'incidents GUB": "NumeroDIncidentsGUB",
    "Nombre d'incidents GUB": "NombreDIncidentsGUB",
}


# A decimal number in ASCII digits, with an optional sign, fraction and exponent.
NUMBER = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def number_from_text(column: Column, name: str, to: T.DataType) -> Column:
    """The number that a JSON number or quoted number states, as ``to`` (32-bit whole numbers or
    doubles). NULL stays NULL; any other text fails the job rather than change a figure unnoticed."""
    text = F.trim(column)
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    if to == T.IntegerType():
        number = F.when((number == F.floor(number)) & (F.abs(number) < 2 ** 31), number.cast("long")).try_cast("int")
    return F.when(number.isNotNull() | column.isNull(), number).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not a number of type {to.simpleString()}: "), column)).cast(to))


def _as_text(data_type: T.DataType) -> T.DataType:
    """``data_type`` with every number in it as text, so that quoted numbers can be read too."""
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in data_type])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_as_text(data_type.elementType))
    return T.StringType() if isinstance(data_type, T.NumericType) else data_type


def _with_numbers(column: Column, name: str, data_type: T.DataType) -> Column:
    """``column``, which has the type :func:`_as_text` gives, as ``data_type``."""
    if isinstance(data_type, T.StructType):
        fields = [_with_numbers(column[f.name], f"{name}.{f.name}", f.dataType).alias(f.name) for f in data_type]
        return F.when(column.isNotNull(), F.struct(*fields))
    if isinstance(data_type, T.ArrayType):
        return F.transform(column, lambda entry: _with_numbers(entry, name, data_type.elementType))
    return number_from_text(column, name, data_type) if isinstance(data_type, T.NumericType) else column


# Other spellings of JSON field names: the income files end the name's field with a space.
FIELD_SPELLINGS = {"neigh_name": ["neigh_name", "neigh_name "]}


def read_collection(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "json",
                    options: dict | None = None) -> DataFrame:
    """A raw document collection in its declared schema. In JSON files a number may be quoted, and a
    document or number that can't be read fails the job; other formats have types of their own."""
    if fmt != "json":
        return scan_collection(spark, location, schema, fmt, options)
    fields = [T.StructField(name, _as_text(f.dataType)) for f in schema for name in FIELD_SPELLINGS.get(f.name, [f.name])]
    raw = scan_collection(spark, location, T.StructType(fields), fmt, {"mode": "FAILFAST"} | (options or {}))
    return raw.select(*[_with_numbers(F.coalesce(*[F.col(f"`{name}`") for name in FIELD_SPELLINGS.get(f.name, [f.name])]),
                                      f.name, f.dataType).alias(f.name) for f in schema])


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of files that each hold one JSON array, with the columns ``schema`` and ``source_file``,
    the file's name. A record that can't be read fails the job.

    Files are cut at every closing brace, so several tasks can read one file and each reads its part
    once. That suits flat records without braces in their texts. Files in which any piece is not
    a whole record are found first and read as a whole, each by one task.
    """
    file = [F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_name").alias("source_file")]
    text = F.regexp_replace("value", r"\A\s*[\[,]\s*(?=\{)", "")
    broken = "__broken"
    parsed = F.from_json(F.concat(text, F.lit("}")), T.StructType([*schema, T.StructField(broken, T.StringType())]),
                         {"columnNameOfCorruptRecord": broken})
    pieces = spark.read.option("lineSep", "}").text(path).select("value", *file)
    last = F.col("value").rlike(r"\A\s*\]\s*\z")
    whole_record = F.col("value").rlike(r"\A\s*[\[,]\s*\{") & F.is_valid_utf8("value") & parsed[broken].isNull()
    cut_well = (F.every(last | whole_record) & (F.count_if(last) == 1) & (F.count_if(F.col("value").rlike(r"\A\s*\[")) == 1))
    uncut = [r[0] for r in pieces.groupBy("__path").agg(cut_well.alias("cut_well")).where(~F.col("cut_well")).collect()]

    records = (pieces.where(~last & ~F.col("__path").isin(uncut)).select(parsed.alias("record"), "source_file")
               .select(*[F.col("record")[f.name].alias(f.name) for f in schema], "source_file"))
    if not uncut:
        return records
    whole = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return records.unionByName(whole.select("*", *file).where(F.col("__path").isin(uncut)).drop("__path"))


def read_incident_json(spark: SparkSession, path: str,
                       spaced_names: dict[str, str] | None = None) -> DataFrame:
    """Reads yearly incident files, each one JSON array of records in either
    layout, into the incident table layout. ``source_file`` is the file name. Numbers may be quoted."""
    spaced_names = spaced_names or SPACED_FIELD_NAMES
    target_types = {f.name: f.dataType for f in schemas.INCIDENTS.fields}
    raw_names = [f.name for f in schemas.INCIDENTS.fields if f.name != "source_file" and f.name not in spaced_names.values()]
    raw_fields = [T.StructField(name, T.StringType()) for name in [*raw_names, *spaced_names]]

    def value(raw: str, name: str) -> Column:
        column = F.col(f"`{raw}`")
        return number_from_text(column, raw, T.IntegerType()) if target_types[name] == T.IntegerType() else column

    df = read_json_arrays(spark, path, T.StructType(raw_fields))
    cols = []
    for f in schemas.INCIDENTS.fields:
        if f.name == "source_file":
            cols.append(F.col("source_file"))
        elif f.name in spaced_names.values():
            cols.append(F.coalesce(*[value(raw, name) for raw, name in spaced_names.items() if name == f.name]).alias(f.name))
        else:
            cols.append(value(f.name, f.name).alias(f.name))
    return df.select(*cols)


def read_listing_folders(spark: SparkSession, path: str) -> DataFrame:
    """All listing files under ``path``. Rows without a snapshot name get that of their
    folder, such as ``2020_03_01_portal``, or else of their file. One without a date fails the job,
    because the latest row of a listing could not be told."""
    df = spark.read.schema(schemas.LISTINGS).option("recursiveFileLookup", "true").parquet(path)
    path_of_row = F.col("_metadata.file_path")
    # The folder has a column of its own, so that it is cut out of a row's path once, and the file's name is only looked at without it.
    df = df.select("*", path_of_row.alias("__path"), F.regexp_extract(path_of_row, r"/([^/]+)/[^/]+$", 1).alias("__folder"))
    file = F.regexp_extract("__path", r"/([^/.]+)[^/]*$", 1)
    name = (F.when(F.col("snapshot").isNotNull(), F.when(snapshot_date("snapshot").isNotNull(), F.col("snapshot")))
            .when(snapshot_date("__folder").isNotNull(), F.col("__folder")).when(snapshot_date(file).isNotNull(), file))
    missing = F.raise_error(F.concat(F.lit("no snapshot date for "), F.col("__path"))).cast("string")
    return df.withColumn("snapshot", F.coalesce(name, missing)).drop("__path", "__folder")


def import_tables(spark: SparkSession, out: str, collections: dict[str, str], incidents: str, listings: str,
                  fmt: str = "json", options: dict | None = None) -> None:
    """Writes raw files as the tables that the consolidation reads from the folder ``out``.

    ``collections`` says where rent_lookup, income_lookup and income_opendata are: files
    of the format ``fmt``, or collections of a document store whose connector has that
    name. Tables of an earlier import are replaced, but only once everything has been read.
    """
    frames = {name: read_collection(spark, collections[name], schema, fmt, options) for name, schema in JSON_COLLECTIONS.items()}
    for name in ("rent_lookup", "income_lookup"):
        check_document_ids(frames[name], name)
    frames |= {"incidents": read_incident_json(spark, incidents), "listings": read_listing_folders(spark, listings)}
    replace_together(spark, {table_path(out, name): df for name, df in frames.items()})
