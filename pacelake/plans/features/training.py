"""Training table helpers and readers for separate train, test and label files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelake.functions.numbers import nan_to_null
from pacelake.functions.text import empty_to_null
from pacelake.operators.ordered import with_row_number
from pacelake.operators.quality import null_audit
from pacelake.schemas import TRAINING_LAPS, column_names
from pacelake.sources.files import with_record_number, read_csv, read_csv_column
from pacelake.workspace import write_and_read_back

# The lap time model's features, in input order, and its label.
FEATURES = (
    "race",
    "circuit",
    "latitude",
    "longitude",
    "altitude",
    "driver",
    "car_number",
    "constructor",
    "avg_driver_finish",
    "avg_constructor_finish",
    "lap_number",
    "lap_position",
    "pit_stop",
    "pit_count",
    "pit_time_ms",
)
CATEGORICAL_FEATURES = ("race", "circuit", "driver", "constructor")
LABEL = "lap_time_ms"
UNUSED_COLUMNS = ("race_date", "race_time")

LABEL_FILE_SCHEMA = f"line_no bigint, {LABEL} int"


def filter_split(training_df: DataFrame, data_split: str) -> DataFrame:
    """Return the rows of the ``train`` or ``test`` split."""
    return training_df.filter(F.col("data_split") == data_split)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since the source files use NaN for missing values."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def count_missing_values(training_df: DataFrame) -> DataFrame:
    """Count missing values per split and column, excluding the row and race IDs."""
    return null_audit(
        training_df,
        ["data_split"],
        training_df.drop("row_id", "data_split", "race_id").columns,
    )


def get_circuit_altitudes(training_df: DataFrame) -> DataFrame:
    """Return the distinct circuit-altitude pairs in the train split."""
    return replace_nan_with_null(
        filter_split(training_df, "train").select("circuit", "altitude")
    ).distinct()


def read_training_files(
    spark: SparkSession, train_path: str, test_path: str, labels_path: str
) -> DataFrame:
    """Build the training table from train, unlabelled test and test label CSV files with numbered rows.

    The label on line n matches the nth test row by ``row_id``, regardless of how rows are split across
    files. Raises ``ValueError`` unless each line number from 1 to the test row count has exactly one
    label and there are no others. The date and time columns are dropped if present.
    """
    train_df = read_csv(
        spark, train_path, _schema_without("data_split"), UNUSED_COLUMNS
    )
    test_df = read_csv(
        spark, test_path, _schema_without("data_split", LABEL), UNUSED_COLUMNS
    )
    test_df = with_row_number(test_df.drop("file", "place"), [], ["row_id"], "line_no")
    return _combine_labelled_splits(
        train_df, test_df, read_csv(spark, labels_path, LABEL_FILE_SCHEMA)
    )


def read_training_exports(
    spark: SparkSession, train_path: str, test_path: str, labels_path: str
) -> DataFrame:
    """Like :func:`read_training_files`, but for files without row IDs, race IDs or line numbers.

    Records are numbered by file name, then position in the file. That number is the ``row_id`` within
    each split and the join key for labels. ``race_id`` is a hash of the race name, date and time.
    """

    def read_with_ids(path: str, *excluded_columns: str) -> DataFrame:
        records_df = read_csv(
            spark,
            path,
            _schema_without("row_id", "race_id", "data_split", *excluded_columns),
            UNUSED_COLUMNS,
        )
        return with_record_number(records_df, "row_id").withColumn(
            "race_id", F.xxhash64("race", *UNUSED_COLUMNS)
        )

    labels_df = with_record_number(
        read_csv_column(spark, labels_path, LABEL, "int"), "line_no"
    )
    test_df = read_with_ids(test_path, LABEL).withColumn("line_no", F.col("row_id"))
    return write_and_read_back(
        _combine_labelled_splits(read_with_ids(train_path), test_df, labels_df)
    )


def _combine_labelled_splits(
    train_df: DataFrame, test_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    _validate_labels(labels_df, test_df.count())
    columns = column_names(_schema_without(*UNUSED_COLUMNS))
    train_df, test_df = (
        split_df.withColumn("data_split", F.lit(split_name)).select(*columns)
        for split_name, split_df in {
            "train": train_df,
            "test": test_df.join(labels_df, "line_no"),
        }.items()
    )
    return replace_nan_with_null(train_df.union(test_df)).withColumns(
        {name: empty_to_null(name) for name in CATEGORICAL_FEATURES}
    )


def _schema_without(*excluded_columns: str) -> str:
    return StructType(
        [
            field
            for field in StructType.fromDDL(TRAINING_LAPS)
            if field.name not in excluded_columns
        ]
    ).toDDL()


def _validate_labels(labels_df: DataFrame, test_row_count: int) -> None:
    valid_line_no = F.when(
        F.col("line_no").between(1, test_row_count), F.col("line_no")
    )
    label_count, matched_count = labels_df.agg(
        F.count("*"), F.count_distinct(valid_line_no)
    ).first()
    if not label_count == matched_count == test_row_count:
        raise ValueError(
            f"{test_row_count} test rows, but {label_count} labels, of which {matched_count} fit a row of their own"
        )
