"""Jobs that prepare the training data: the extract, features, scaling and folds."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import racing
from furlong.functions.numeric import flag
from furlong.modelling.parameters import FULL_SETTINGS, Settings
from furlong.operators import audits, extract, features, scaling, splits
from furlong.operators.features import MODEL_FEATURES, ROW_COLUMNS, START_COLUMNS
from furlong.periods import HELD_OUT, TRAINING, Period
from furlong.plans.ingest import (
    export_extract,
    build_joined_extract,
    write_loaded_tables,
)
from furlong.session import shuffle_cleanup
from furlong.sources.formats import FAST_GZIP
from furlong.sources.store import Store


def read_extract(source: Store, columns: Collection[str] | None = None) -> DataFrame:
    """Build the extract from the stored tables, falling back to an export if they are missing.

    Fails if the export has a malformed line; ``extract_csv_load`` quarantines such lines instead.
    If ``columns`` is given, all other columns are dropped.
    """
    if source.has("race_starts"):
        return build_joined_extract(source, columns)
    rows = source.scan("training_extract", extract.EXTRACT).strictly()
    return rows if columns is None else rows.drop(*set(rows.columns) - set(columns))


def feature_table(
    source: Store, feature_names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the labelled rows of the extract with the requested features, unscaled.

    The rows are materialised by day, so readers can skip the days and columns they do not need.
    """
    rows = read_extract(source, features.get_required_columns(feature_names))
    return features.start_features(rows, only=feature_names, stored=True)


def scale_and_split(
    features_df: DataFrame,
    output: Store | None = None,
    settings: Settings = FULL_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Scale a ``feature_table`` using bounds fitted on all rows and split it into train and test.

    The bounds are saved to ``output``, since models fitted on these rows need them for new starts.
    """
    bounds = scaling.fit_bounds(features_df, features_df.drop(*ROW_COLUMNS).columns)
    if output is not None:
        bounds = output.write("scaling_bounds", bounds.coalesce(1))
    matrix = features.model_matrix(
        features_df, bounds, settings.training, settings.held_out
    )
    return matrix.filter(settings.training.contains()), matrix.filter(
        settings.held_out.contains()
    )


def write_features(rows: DataFrame, output: Store) -> None:
    """Write the full feature table of an extract to ``output``, partitioned by ``year``."""
    features_df = features.start_features(rows).withColumn("year", F.year("race_date"))
    with shuffle_cleanup(output.spark):
        output.write("start_features", features_df, partition_by=["year"])
    # Save the schema separately: an empty partitioned table has no files to infer it from.
    output.write("start_features_schema", features_df.limit(0).drop("year"))


def read_stored_features(output: Store, feature_names: Sequence[str]) -> DataFrame:
    """Read the output of ``write_features`` in the same layout as ``feature_table``."""
    features_df = output.read(
        "start_features", output.read("start_features_schema").schema
    )
    return features.project_features(features_df, feature_names)


def split_stored_features(
    output: Store, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Read the stored features and return the scaled train and test sets."""
    return scale_and_split(
        read_stored_features(output, settings.features), output, settings
    )


def training_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join every valid start to its week's snapshots and export the result as CSV."""
    return export_extract(Store(spark, data_dir), Store(spark, output_dir))


def snapshot_fallback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each start to the latest snapshots as of its week, so a missing roster drops no rows."""
    source = Store(spark, data_dir)
    return extract.join_snapshots_as_of(source.read("race_starts"), source.snapshots())


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract's numeric columns before zero filling masks missing values."""
    rows = read_extract(Store(spark, data_dir))
    numeric_columns = [
        name for name, data_type in rows.dtypes if data_type in ("int", "double")
    ]
    return audits.profile_columns(rows, numeric_columns)


def start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: the extract with labels and the history of every participant."""
    return features.start_features(read_extract(Store(spark, data_dir)))


def extract_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the training extract from CSV and export its feature table as gzipped CSV.

    Uses the extract in ``data_dir`` if it exists; otherwise exports one first. Malformed lines are
    quarantined in ``extract_line_rejects``.
    """
    source = Store(spark, data_dir)
    output = Store(spark, output_dir)
    if not source.has("training_extract"):
        export_extract(source, output)
        source = output
    rows, rejects = source.scan("training_extract", extract.EXTRACT)
    write_loaded_tables(output, {"extract_line_rejects": rejects})
    features_df = features.start_features(rows, stored=True)
    output.write("feature_table", features_df, "csv", **FAST_GZIP)
    return features_df


def category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the distance, course condition, origin and sex of each start."""
    flags = {
        **racing.category_flags(F.col("distance"), racing.DISTANCE_FLAGS),
        **racing.category_flags(
            racing.course_condition(F.col("humidity")), racing.CONDITION_FLAGS
        ),
        **racing.category_flags(F.col("horse_birth"), racing.ORIGIN_FLAGS),
        **racing.category_flags(F.col("horse_sex"), racing.SEX_FLAGS),
    }
    return (
        Store(spark, data_dir)
        .read("race_starts")
        .withColumns(flags)
        .select("id", *flags)
    )


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING,
    held_out: Period = HELD_OUT,
) -> DataFrame:
    """Build the train and test rows, with the 141 model features scaled to [0, 1]."""
    features_df = feature_table(Store(spark, data_dir))
    bounds = scaling.fit_bounds(features_df, MODEL_FEATURES)
    return features.model_matrix(features_df, bounds, training, held_out)


def train_bounds_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Period = TRAINING,
    since: date = HELD_OUT.start,
) -> DataFrame:
    """Scale later starts with the saved training-period bounds and count out-of-range values."""
    output = Store(spark, output_dir)
    starts = Store(spark, data_dir).read("race_starts")
    bounds = scaling.fit_bounds(
        starts.filter(training.contains("current_day")), START_COLUMNS
    )
    later_starts = starts.filter(F.col("current_day") >= F.lit(since)).select(
        "id", *START_COLUMNS
    )
    scaled = scaling.min_max_scale(
        later_starts, output.write("training_bounds", bounds.coalesce(1))
    )
    n_out_of_range = sum(flag(~F.col(name).between(0, 1)) for name in START_COLUMNS)
    return output.write("scaled_starts", scaled.withColumn("n_outside", n_out_of_range))


def expanding_folds(
    spark: SparkSession, data_dir: str, period: Period = TRAINING
) -> DataFrame:
    """Assign the starts of a period to three chronological expanding-window folds."""
    results = extract.as_results(Store(spark, data_dir).read("race_starts"))
    label = racing.target(F.col("position_at_finish")).alias("target")
    return splits.expanding_folds(results, period).select(
        "fold", "id", "race_date", "cut_date", "role", label
    )
