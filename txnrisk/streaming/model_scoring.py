"""Score the transaction stream with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.functions.columns import all_not_null, flag
from txnrisk.models.payments import PAYMENT_FIELDS
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators.messages import decode_transactions
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS, select_fields
from txnrisk.storage.files import Location
from txnrisk.storage.tables import Table
from txnrisk.streaming.job import StreamJob


class ModelScorer(StreamJob):
    """Appends each message's fraud probability and rule-based high-value flag to ``scores``.

    Messages without an event time are skipped.
    """

    def __init__(
        self, folder: Location, model: Scorecard, rules: RuleSet = CURRENT_RULES
    ):
        super().__init__(folder)
        self._model = model
        self._amount_limit = rules.amount_limit
        schema = {
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS),
            "transaction_id": "string",
            "high_value_flag": "int",
            "fraud_probability": "double",
        }
        self.scores = Table(folder / "scores", schema)

    def has_finished(self, commit_id: str) -> bool:
        return self.scores.has(commit_id)

    def result(self) -> DataFrame:
        return self.scores.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        fields = ["transaction_id", *PAYMENT_FIELDS]
        transactions = decode_transactions(messages, fields).filter(
            all_not_null("event_time")
        )
        flagged = transactions.withColumn(
            "high_value_flag", flag(col("amount") > self._amount_limit)
        )
        return flagged.select(*MESSAGE_ID_COLUMNS, *fields, "high_value_flag")

    def process(self, batch: DataFrame, commit_id: str) -> None:
        self.scores.append(self._model.score(batch), commit_id)
