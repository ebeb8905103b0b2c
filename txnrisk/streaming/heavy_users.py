"""Heavy-hitter detection: find the stream's most active users with a fixed-size summary.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from txnrisk.functions.columns import all_not_null
from txnrisk.operators.messages import decode_transactions
from txnrisk.storage.files import Location
from txnrisk.storage.tables import Ledger, Table
from txnrisk.storage.workspace import cached
from txnrisk.streaming.job import StreamJob


class HeavyHitterTracker(StreamJob):
    """Estimates message counts per user, keeping at most ``counters`` users in state.

    An estimate never exceeds the true count, and undercounts by at most
    ``total_messages / (counters + 1)``, regardless of message order or batch boundaries.
    """

    def __init__(self, folder: Location, counters: int = 2000):
        super().__init__(folder)
        self._counters = counters
        self.summaries = Table(
            folder / "summaries", {"user_id": "string", "messages": "bigint"}
        )
        self.totals = Ledger(folder / "totals", {"total_messages": "bigint"})

    def has_finished(self, commit_id: str) -> bool:
        return self.totals.ends_with(commit_id)

    def result(self) -> DataFrame:
        return self.report()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            decode_transactions(messages, ["user_id"])
            .select("user_id")
            .filter(all_not_null("user_id"))
        )

    def process(self, batch: DataFrame, commit_id: str) -> None:
        incoming = batch.withColumns({"messages": lit(1), "arrived": lit(1)})
        combined = incoming.unionByName(self.summary().withColumn("arrived", lit(0)))
        sums = [F.sum(name).alias(name) for name in ("messages", "arrived")]
        with cached(combined.groupBy("user_id").agg(*sums)) as counts:
            top_users = counts.orderBy(desc("messages")).limit(self._counters + 1)
            exceeds_capacity = count("*") > self._counters
            decrement = top_users.agg(
                when(exceeds_capacity, F.min("messages")).otherwise(0)
            ).first()[0]
            decremented = counts.withColumn("messages", col("messages") - decrement)
            self.summaries.append(decremented.filter(col("messages") > 0), commit_id)
            batch_size = counts.agg(F.sum("arrived")).first()[0] or 0
        self.totals.append(
            {"total_messages": self.totals.total("total_messages", batch_size)},
            commit_id,
        )

    def summary(self) -> DataFrame:
        """Return the counters as of the last completed batch."""
        return self.summaries.read(
            [self.totals.last["commit"]] if self.totals.last else []
        )

    def report(self, one_in: int = 1000) -> DataFrame:
        """Return the users guaranteed to have sent at least ``1 / one_in`` of all messages."""
        total = self.totals.last.get("total_messages", 0)
        return (
            self.summary()
            .filter(col("messages") * one_in >= total)
            .withColumnRenamed("messages", "estimated_messages")
            .withColumn("total_messages", lit(total).cast("bigint"))
        )
