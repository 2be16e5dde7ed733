"""Streaming jobs that serve and count scoring requests.

Duplicate requests share the same ``sent_at``, so deduplication only scans the days present in the batch.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spotwatt.functions.times import HOUR_SECONDS, slot_start, time_slot
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.models.scoring import score
from spotwatt.models.store import load_model, get_latest_model_id
from spotwatt.sources.keyed_table import ScanScope, epoch_day
from spotwatt.sources.requests import is_valid, validate_requests
from spotwatt.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_RESPONSE_SCHEMA = "request_id BIGINT, sent_at TIMESTAMP, status STRING, predicted_price DOUBLE, reason STRING, model_id BIGINT"
_REQUEST_STATUS_SCHEMA = (
    "request_id BIGINT, caller STRING, sent_at TIMESTAMP, status STRING"
)
_REQUEST_COUNTS_SCHEMA = (
    "caller STRING, hour_start TIMESTAMP, n_valid BIGINT, n_rejected BIGINT"
)


def score_requests(validated_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each validated request as ``scored``, with a price and model ID, or ``rejected``, with a reason."""
    response_cols = {
        "predicted_price": when(is_valid(), col("predicted_price")),
        "model_id": when(is_valid(), model.model_id).cast("long"),
        "status": when(is_valid(), "scored").otherwise("rejected"),
    }
    return score(validated_df, model).withColumns(response_cols)


class RequestStream(StreamJob):
    """Base class for jobs that consume scoring requests."""

    inputs = ("score_requests",)

    def validated(self, input_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Validate the batch's requests. Deduplication happens later, after the request bodies are dropped."""
        return validate_requests(self.share_out(input_dfs["score_requests"]))


class RequestScorer(RequestStream):
    """Respond to each request exactly once. Invalid requests are rejected without failing the stream.

    The model is loaded once. With ``follow_models``, a newer model is loaded between micro-batches as soon
    as it is published; earlier requests are not rescored.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model_path: str,
        follow_models: bool = False,
    ) -> None:
        super().__init__(spark, job_dir)
        self.model_path = model_path
        self.follow_models = follow_models
        self.model = load_model(spark, model_path)
        self.answers = self.table(
            "answers", _RESPONSE_SCHEMA, ["request_id"], "sent_at"
        )

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        if self.follow_models and get_latest_model_id(
            self.spark, self.model_path
        ) not in (None, self.model.model_id):
            self.model = load_model(self.spark, self.model_path)
            logger.info(
                "model %d serves from batch %d on", self.model.model_id, batch_no
            )
        responses_df = (
            score_requests(self.validated(input_dfs), self.model)
            .select(*self.answers.columns)
            .distinct()
        )
        self.answers.put(self.answers.unseen(responses_df), batch_no)

    def result(self) -> DataFrame:
        return self.answers.read()


class RequestHealthStream(RequestStream):
    """Count valid and rejected requests per caller and UTC hour."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.verdicts = self.table(
            "verdicts", _REQUEST_STATUS_SCHEMA, ["request_id"], "sent_at"
        )
        self.counts = self.table(
            "counts", _REQUEST_COUNTS_SCHEMA, ["caller", "hour_start"], "hour_start"
        )

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        statuses_df = (
            self.validated(input_dfs).select(*self.verdicts.columns).distinct()
        )
        self.verdicts.put(self.verdicts.unseen(statuses_df), batch_no)
        counts_df = self.verdicts.changes(batch_no).select(
            "caller",
            slot_start(time_slot("sent_at", HOUR_SECONDS), HOUR_SECONDS).alias(
                "hour_start"
            ),
            is_valid().cast("long").alias("n_valid"),
            (~is_valid()).cast("long").alias("n_rejected"),
        )
        if batch_no > 0:
            counts_df = counts_df.unionByName(
                self.counts.read(
                    ScanScope.of(counts_df.select(epoch_day("hour_start")))
                )
            )
        totals = [F.sum(name).alias(name) for name in ("n_valid", "n_rejected")]
        self.counts.put(
            counts_df.groupBy("caller", "hour_start").agg(*totals), batch_no
        )

    def result(self) -> DataFrame:
        return self.counts.read()
