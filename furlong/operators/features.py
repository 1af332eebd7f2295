"""Build the feature table and the model matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from furlong.functions.dates import calendar_parts
from furlong.functions.numeric import quoted, finite_or_zero
from furlong.functions.racing import CONDITION_FLAGS, SEX_FLAGS, outcome_labels
from furlong.operators import history
from furlong.operators.extract import counter_names
from furlong.operators.scaling import min_max_scale
from furlong.operators.splits import split_by_date_range
from furlong.periods import HELD_OUT, TRAINING, Period
from furlong.schemas import KINDS
from furlong.session import Scratch, checkpoint_to_parquet

# Identifier and label columns of the model matrix.
ROW_COLUMNS = ("id", "round_detail", "race_date", "target")

# Odds already encode the market's prediction, so they are opt-in features.
ODDS = ("win_odd", "place_odd")

# The numeric columns of a stored start that are known before the race.
START_COLUMNS = (
    "distance",
    "humidity",
    "grade",
    "start_number",
    "horse_age",
    "burden_weight",
    "rating",
    "horse_weight",
    "horse_weight_diff",
    *ODDS,
)

# Model features taken directly from a start and its snapshots.
BASE_FEATURES = (
    "distance",
    *CONDITION_FLAGS,
    "start_number",
    "horse_age",
    "burden_weight",
    "horse_weight",
    "horse_weight_diff",
    *counter_names("horse").values(),
    "horse_grade",
    "trainer_age",
    "trainer_career",
    *counter_names("trainer").values(),
    "jockey_age",
    "jockey_career",
    "jockey_weight",
    *counter_names("jockey").values(),
    "birth_korea",
    "birth_other",
    *SEX_FLAGS,
    "weekday",
    "month",
)

# Form column prefix for each entity kind. Saved models depend on these feature names.
FORM_PREFIXES = {
    "horse": "pre11_horse_id_",
    "jockey": "pre11_jockey_",
    "trainer": "pre11_trainer_",
}

# History columns that include same-day results. They leak the target and must never be features.
_LEAKY_COLUMNS = (*history.RECORD, "form_win", "form_place")


def history_feature_names(kind: str) -> dict[str, str]:
    """Map the numeric columns of ``build_entity_history`` to their feature table names."""
    form_metrics = (*history.FORM, *history.MOMENTUM)
    return {
        "entity_id": f"{kind}_id",
        **{name: f"{kind}_{name}" for name in history.RECORD},
        **{f"pre_{name}": f"pre_{kind}_{name}" for name in history.RECORD},
        **{f"form_{name}": FORM_PREFIXES[kind] + name for name in form_metrics},
    }


MODEL_FEATURES = BASE_FEATURES + tuple(
    feature
    for kind in KINDS
    for column, feature in history_feature_names(kind).items()
    if column not in _LEAKY_COLUMNS
)


def fill_non_finite(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in all numeric columns except ``keep``."""
    fill_exprs = {}
    for field in rows.drop(*keep).schema:
        if isinstance(field.dataType, IntegralType):
            fill_exprs[field.name] = F.expr(f"coalesce({quoted(field.name)}, 0)")
        elif isinstance(field.dataType, FractionalType):
            fill_exprs[field.name] = finite_or_zero(field)
    return rows.withColumns(fill_exprs)


def build_entity_history(
    results: DataFrame, min_starts: int = history.MIN_STARTS
) -> DataFrame:
    """Compute the entity ID, current and prior record, form and sums per entity and day.

    ``results`` is scanned three times, so it should be materialized. Daily rows are shuffled once.
    """
    appearances_df = history.appearances(results, "id", "race_date")
    return (
        history.entity_daily_counts(results, by_entity=True)
        .transform(history.on_calendar, history.race_day_calendar(appearances_df))
        .join(history.assign_first_seen_ids(appearances_df), ["name", "kind"])
        .transform(history.cumulative_rates)
        .transform(history.with_earlier_totals)
        .transform(history.previous_day_lag)
        .transform(history.with_form, min_starts, prefix="form_", keep_sums=True)
    )


def _rates_as_sums(
    kind: str, aliases: dict[str, str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return ``aliases`` with rates replaced by their sums, and the SQL to recompute the rates."""
    formulas = {f"form_{name}": sql for name, sql in history.form_formulas().items()}
    formulas |= history.rate_formulas()
    input_aliases = {
        column: name for column, name in aliases.items() if column not in formulas
    }
    templates = {
        name: formulas[column] for column, name in aliases.items() if column in formulas
    }
    for sql in templates.values():
        for column in sql.get_identifiers():
            input_aliases.setdefault(column, f"_{kind}_{column.lstrip('_')}")
    return input_aliases, {
        name: sql.substitute(input_aliases) for name, sql in templates.items()
    }


def get_required_columns(features: Sequence[str]) -> set[str]:
    """Return the column names that ``start_features`` needs to produce only ``features``."""
    return {*ROW_COLUMNS, *KINDS, "position_at_finish", *features}


def start_features(
    extract_df: DataFrame,
    only: Sequence[str] | None = None,
    min_starts: int = history.MIN_STARTS,
    stored: bool = False,
) -> DataFrame:
    """Add labels, calendar parts and horse, jockey and trainer history to the extract.

    Missing numeric values become 0, except for the finishing position. If ``only`` is given, the
    result is narrowed with ``project_features`` and unused columns are pruned before the joins.
    If ``stored`` is set, the result is checkpointed, so reads can skip unneeded days and columns.

    Form and lifetime rates are shuffled and stored as their sums, which take far less space.
    """
    aliases_by_kind = {kind: history_feature_names(kind) for kind in KINDS}
    for kind in ("jockey", "trainer"):
        aliases_by_kind[kind]["pre_race_date"] = f"pre_{kind}_race_date"
    if only is not None:
        required = get_required_columns(only)
        extract_df = extract_df.drop(*set(extract_df.columns) - required)
        for kind, aliases in aliases_by_kind.items():
            aliases_by_kind[kind] = {
                column: name for column, name in aliases.items() if name in required
            }
    history_exprs = {
        name: name for aliases in aliases_by_kind.values() for name in aliases.values()
    }
    for kind in KINDS:
        aliases_by_kind[kind], rate_exprs = _rates_as_sums(kind, aliases_by_kind[kind])
        history_exprs |= rate_exprs

    scratch = Scratch(extract_df.sparkSession)
    # IDs are not unique in the extract, so salting needs a separate row ID.
    starts_df = scratch.table(
        extract_df.withColumn("_row", F.monotonically_increasing_id())
    )
    history_df = build_entity_history(starts_df, min_starts)
    filled_df = fill_non_finite(starts_df, keep=["position_at_finish", "_row"])
    joined_df = history.history_join_by_day(
        filled_df, history_df, aliases_by_kind, row_id="_row"
    )
    columns_to_drop = ["_row", *([] if only is None else set(KINDS) - set(only))]
    if stored:
        # Rows are clustered by day, so Parquet statistics already allow data skipping by date.
        # Partitioning the output by date would make every task sort its wide rows and spill.
        with scratch:
            joined_df = checkpoint_to_parquet(joined_df.drop(*columns_to_drop))
    derived_columns = {
        **outcome_labels(F.col("position_at_finish")),
        **calendar_parts(F.col("race_date")),
    }
    features_df = joined_df.selectExpr(
        *map(quoted, starts_df.drop(*columns_to_drop).columns),
        *[f"{sql} AS {name}" for name, sql in history_exprs.items()],
    ).withColumns(derived_columns)
    return features_df if only is None else project_features(features_df, only)


def project_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select ``ROW_COLUMNS`` and the given features from a feature table."""
    return df.selectExpr(*map(quoted, [*ROW_COLUMNS, *features]))


def model_matrix(
    df: DataFrame,
    bounds_df: DataFrame,
    training: Period = TRAINING,
    held_out: Period = HELD_OUT,
) -> DataFrame:
    """Split ``project_features`` output into train and test rows and min-max scale the features."""
    return min_max_scale(split_by_date_range(df, training, held_out), bounds_df)
