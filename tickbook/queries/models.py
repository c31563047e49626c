"""Model fitting and scoring queries. Trained models are saved and reloaded before scoring."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbook.models import factors
from tickbook.models.calibration import calibrate_surfaces
from tickbook.models.quotes import QuoteModel
from tickbook.models.regimes import RegimeModel, daily_fund_features
from tickbook.models.saving import SavedModel
from tickbook.models.smile import fit_smiles
from tickbook.models.width import WidthModel, select_width_features
from tickbook.schema import QUOTE_KEY
from tickbook.sources.inputs import read_ticks
from tickbook.sources.scans import scan
from tickbook.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

TRAINING_END = datetime(2023, 11, 17, tzinfo=UTC)


def _save_and_reload[M: SavedModel](
    spark: SparkSession, model: M, path: str | None
) -> M:
    path = path or f"{new_scratch_path(spark, 'model')}/model.json"
    model.save(spark, path)
    log.info("saved %s to %s", type(model).__name__, path)
    return type(model).load(spark, path)


def smile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level, skew and curvature of the volatility smile for each expiry and tick."""
    return fit_smiles(read_ticks(spark, data_dir))


def surface_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a smooth, arbitrage-free volatility surface with event variance for each tick."""
    return calibrate_surfaces(read_ticks(spark, data_dir))


def term_structure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main factors of volatility term structure movements across all funds."""
    return factors.term_structure_factors(read_ticks(spark, data_dir))


def market_width_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Train a quote width model on ticks before ``training_end``, and score the remaining ticks."""
    ticks = read_ticks(spark, data_dir)
    model = _save_and_reload(
        spark,
        WidthModel.fit(select_width_features(scan(ticks, end=training_end))),
        model_path,
    )
    predictions = model.predict(select_width_features(scan(ticks, start=training_end)))
    return predictions.select(*QUOTE_KEY, "market_width", "predicted_width")


def volatility_regimes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster (fund, day) pairs into four regimes by volatility, price range and quote width."""
    features = materialize(
        daily_fund_features(read_ticks(spark, data_dir)), "fund-days"
    )
    return _save_and_reload(spark, RegimeModel.fit(features), model_path).assign(
        features
    )


def bad_quote_detection(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit an anomaly detection model, and flag spikes, stale values and inconsistent Greeks."""
    ticks = read_ticks(spark, data_dir)
    return _save_and_reload(spark, QuoteModel.fit(ticks), model_path).flag(ticks)
