"""Tests that large fits run sequentially and store their folds compressed. Uses synthetic data."""

import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.ml.classification import GBTClassifier

from furlong.modelling import coding, holding
from furlong.modelling.boosting import TASK_ROWS_SETTING, Trainer
from furlong.modelling.parameters import Parameters
from tests import volumes

FEATURES = ["speed", "luck"]
CUTOFF_DATE = date(2020, 3, 1)
SUBSAMPLING_PARAMS = Parameters(3, 0.09, 2, 10, 20, feature_share=0.6, row_share=0.5)


@pytest.fixture
def rows(spark, configure):
    configure(
        {TASK_ROWS_SETTING: 400, "spark.sql.execution.arrow.maxRecordsPerBatch": 150}
    )
    return spark.range(1_500, numPartitions=2).selectExpr(
        "id",
        "date'2020-01-01' + int(id div 15) AS race_date",
        "pmod(hash(id), 97) / 97 AS speed",
        "pmod(hash(-id), 89) / 89 AS luck",
        "int(pmod(hash(id, 1), 200) < pmod(hash(id), 97)) AS target",
    )


def test_row_budget_limits_concurrent_fits(rows, configure, monkeypatch):
    configure({holding.HELD_ROWS_SETTING: 2_000})
    events, original_fit = [], GBTClassifier._fit

    def spy_fit(self, dataset):
        events.append("begin")
        model = original_fit(self, dataset)
        events.append("end")
        return model

    monkeypatch.setattr(GBTClassifier, "_fit", spy_fit)
    with Trainer(rows, FEATURES) as trainer:
        trainer.fit_all(
            [
                (replace(SUBSAMPLING_PARAMS, trees=1, seed=seed), date.max)
                for seed in range(3)
            ]
        )
    assert events == ["begin", "end"] * 3


def test_large_fold_shuffle_is_compressed_and_preserves_order(spark, configure):
    configure({TASK_ROWS_SETTING: 4_000})
    feature_cols = [f"rate_{i}" for i in range(40)]
    # The last 2,500 rows are identical.
    ids_df = spark.range(12_000, numPartitions=2).selectExpr("least(id, 9500) AS id")
    wide_df = ids_df.selectExpr(
        "id",
        "date'2020-01-01' AS race_date",
        "int(id % 9 = 0) AS target",
        *[f"pmod(hash(id, '{name}'), 5) / 7 AS {name}" for name in feature_cols],
    )

    def measure_folds():
        with Trainer(wide_df.filter("id < 9500"), feature_cols) as uniform, Trainer(
            wide_df, feature_cols
        ) as skewed:
            n_bytes = volumes.measure_shuffle_write_bytes(
                spark, lambda: uniform._weighted(CUTOFF_DATE, 8.0)
            )
            folds = [
                trainer._weighted(CUTOFF_DATE, 8.0) for trainer in (uniform, skewed)
            ]
            layout_exprs = "monotonically_increasing_id()", "hash(*)"
            return n_bytes, [fold.selectExpr(*layout_exprs).collect() for fold in folds]

    row_shuffle_bytes, expected = measure_folds()
    configure({holding.HELD_ROWS_SETTING: 100})
    block_shuffle_bytes, actual = measure_folds()
    assert actual == expected and 0 < block_shuffle_bytes < 0.75 * row_shuffle_bytes


def test_large_fit_cleans_up_shuffle_files(spark, rows, configure):
    configure({holding.HELD_ROWS_SETTING: 100})
    with Trainer(rows, FEATURES) as trainer:
        files_before = volumes.list_shuffle_files(spark)
        trainer.fit(SUBSAMPLING_PARAMS)
        deadline = time.monotonic() + 30
        while (
            volumes.list_shuffle_files(spark) - files_before
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert not volumes.list_shuffle_files(spark) - files_before


def test_large_fold_builds_vectors_without_row_wise_udf(rows, configure, capsys):
    configure({holding.HELD_ROWS_SETTING: 100})
    with Trainer(rows, FEATURES) as trainer:
        train_df = trainer._weighted(date.max, 8.0)
        train_df.explain()
        actual = sorted(
            (row.target, *row.features.values) for row in train_df.collect()
        )
    assert actual == sorted(map(tuple, rows.select("target", *FEATURES).collect()))
    plan = capsys.readouterr().out
    assert "UDF" not in plan and "array_to_vector" not in plan


@pytest.mark.parametrize("drawn_rows", [0, 500])
def test_codec_round_trip_is_lossless_for_any_sample_size(
    spark, monkeypatch, drawn_rows
):
    monkeypatch.setattr(coding, "DRAWN_ROWS", drawn_rows)
    monkeypatch.setattr(coding, "MOST_VALUES", 20)
    edge_cases = [
        "id / 7",
        "id % 30 / 11",
        "if(id % 2 = 0, 0d, double('-0.0'))",
        "1e300 * (id % 3)",
    ]
    values_sql = ", ".join(
        [*edge_cases, *(f"pmod(hash(id, {seed}), 9) / 13" for seed in range(30))]
    )
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "id", f"array({values_sql}) AS values"
    )
    encode, decode = coding.build_value_codec(df, 2_000)
    batch = df.toArrow().combine_chunks().to_batches()[0]
    encoded = encode(batch)
    expected = batch.slice(5)["values"].flatten().to_numpy().tobytes()
    assert decode(encoded.slice(5))["values"].flatten().to_numpy().tobytes() == expected
    assert (encoded.nbytes < 0.4 * batch.nbytes) == (drawn_rows > 0)


def test_folds_over_row_budget_are_checkpointed_one_at_a_time(
    spark, rows, configure, monkeypatch
):
    requests = [
        (replace(SUBSAMPLING_PARAMS, trees=1), cutoff)
        for cutoff in (CUTOFF_DATE, date.max)
    ]
    with Trainer(rows, FEATURES) as trainer:
        expected = trainer.fit_all(requests)
    configure({holding.HELD_ROWS_SETTING: 100})
    dirs_before = volumes.list_checkpoint_dirs(spark)
    checkpoint_counts = []
    original_fit = GBTClassifier._fit

    def spy_fit(self, dataset):
        checkpoint_counts.append(len(volumes.list_checkpoint_dirs(spark) - dirs_before))
        return original_fit(self, dataset)

    monkeypatch.setattr(GBTClassifier, "_fit", spy_fit)
    with Trainer(rows, FEATURES) as trainer:
        assert trainer.fit_all(requests) == expected
    assert checkpoint_counts == [1, 1]


def test_long_fit_cleans_up_shuffle_files_while_running(
    spark, rows, configure, monkeypatch
):
    configure({holding.HELD_ROWS_SETTING: 100})
    remaining_files = []
    original_fit = GBTClassifier._fit

    def fit_and_wait_for_cleanup(self, dataset):
        files_before = volumes.list_shuffle_files(spark)
        model = original_fit(self, dataset)
        deadline = time.monotonic() + 60
        while (
            volumes.list_shuffle_files(spark) - files_before
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        remaining_files.append(volumes.list_shuffle_files(spark) - files_before)
        return model

    monkeypatch.setattr(holding, "RELEASE_SHARE", 1)
    monkeypatch.setattr(GBTClassifier, "_fit", fit_and_wait_for_cleanup)
    with Trainer(rows, FEATURES) as trainer:
        trainer.fit(replace(SUBSAMPLING_PARAMS, trees=1))
    assert remaining_files == [set()]


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read from any fold during a test."""
    row_count = spark.sparkContext.accumulator(0)
    original_laid_out = Trainer._laid_out

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    def spy_laid_out(self, cutoff):
        fold_df = original_laid_out(self, cutoff)
        return fold_df.mapInArrow(count_rows, fold_df.schema)

    monkeypatch.setattr(Trainer, "_laid_out", spy_laid_out)
    return row_count


def test_fits_fall_back_when_mllib_validation_api_is_unavailable(
    spark, rows, monkeypatch, caplog
):
    requests = [
        (replace(SUBSAMPLING_PARAMS, trees=1, seed=seed), CUTOFF_DATE)
        for seed in range(2)
    ]
    with Trainer(rows, FEATURES) as trainer, Trainer(
        rows, FEATURES
    ) as fallback_trainer:
        expected = trainer.fit_all(requests)
        monkeypatch.setattr(
            holding, "_checked", lambda _: spark._jvm.System.madeUpMethod()
        )
        assert fallback_trainer.fit_all(requests) == expected
    assert "anew for every fit" in caplog.text


def test_large_fits_share_one_garbage_collection(rows, configure, monkeypatch):
    configure({holding.HELD_ROWS_SETTING: 100})
    gc_calls = []
    monkeypatch.setattr(holding, "RELEASE_SECONDS", 3_600)
    monkeypatch.setattr(holding, "release_ended_shuffles", gc_calls.append)
    with Trainer(rows, FEATURES) as trainer:
        trainer.fit_all(
            [
                (replace(SUBSAMPLING_PARAMS, trees=1, seed=seed), CUTOFF_DATE)
                for seed in range(3)
            ]
        )
    assert len(gc_calls) == 1
