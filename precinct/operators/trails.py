"""Where money can have gone: accounts that chains of transfers reach in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.storage import write_checkpoint


def follow_transfers(transfers: DataFrame) -> DataFrame:
    """Accounts that money of the origin transfers may have reached, how soon and over how many steps.

    ``transfers`` has ``sender``, ``receiver``, ``event_time`` and ``origin``, true where a chain may
    start. Each further transfer of a chain is sent by the receiver of the one before, in the same
    minute or later. Per ``account``: ``first_reached``, ``fewest_transfers`` of any chain ending there,
    and ``transfers_in``, the transfers that end one, repeats included. Rows without a sender,
    receiver or time are left out.

    An account matters only by the earliest time it is reached: whatever a later arrival can
    go on to, an earlier one can too. So each round passes on only the accounts reached for
    the first time or earlier than before. The rounds are as many as the steps of the longest chain needed.
    """
    steps = transfers.dropna(subset=["sender", "receiver", "event_time"]).groupBy(
        "sender", "receiver", "event_time", F.coalesce("origin", F.lit(False)).alias("origin")).agg(F.count(F.lit(1)).alias("n"))
    steps = write_checkpoint(steps, "trail_steps")
    first = steps.where("origin").groupBy(F.col("receiver").alias("account")).agg(F.min("event_time").alias("first_reached"))
    reached = write_checkpoint(first.withColumns({"fewest_transfers": F.lit(1), "sooner": F.lit(True)}), "trail_reached")
    length = 1
    while not reached.where("sooner").isEmpty():
        length += 1
        senders = reached.where("sooner").select(F.col("account").alias("sender"), F.col("first_reached").alias("since"))
        onward = (steps.join(senders, "sender").where("event_time >= since")
                  .groupBy(F.col("receiver").alias("account")).agg(F.min("event_time").alias("time")))
        sooner = F.col("time").isNotNull() & (F.col("first_reached").isNull() | (F.col("time") < F.col("first_reached")))
        reached = write_checkpoint(reached.drop("sooner").join(onward, "account", "full").select(
            "account", F.least("first_reached", "time").alias("first_reached"),
            F.coalesce("fewest_transfers", F.lit(length)).alias("fewest_transfers"), sooner.alias("sooner")), "trail_reached")
    since = reached.select(F.col("account").alias("sender"), F.col("first_reached").alias("since"))
    ending = (steps.join(since, "sender", "left").where("origin OR event_time >= since")
              .groupBy(F.col("receiver").alias("account")).agg(F.sum("n").alias("transfers_in")))
    return reached.drop("sooner").join(ending, "account")
