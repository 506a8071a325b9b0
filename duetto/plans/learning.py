"""Jobs that learn from the collaboration graph: embeddings, link scores and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetto.operators import learning as ml
from duetto.operators.catalog import current_credits
from duetto.operators.current import current_catalogs_by_owner
from duetto.plans import base
from duetto.session import saved
from duetto.sources.tables import Tables


def _owner_credits(t: Tables) -> DataFrame:
    return current_credits(t.catalog_credit_path, ["owner_id"])


def artist_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A 32-dimensional FastRP vector per artist of the whole catalogue graph."""
    return ml.fastrp_embeddings(base.global_edges(Tables(spark, folder)))


def collaboration_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of artist pairs that have not collaborated yet but share neighbours or a track."""
    t = Tables(spark, folder)
    return ml.unlinked_pair_scores(ml.co_credited_pairs(_owner_credits(t)), saved(base.global_edges(t), "edges"))


def predict_entity_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted kinds for resolved artists whose search hit has no type."""
    t = Tables(spark, folder)
    catalogs = current_catalogs_by_owner(t.catalog_listing)
    features = ml.artist_features(base.best_matches(t), catalogs, _owner_credits(t), base.global_edges(t))
    predictions, _ = ml.predict_types(features)
    return predictions
