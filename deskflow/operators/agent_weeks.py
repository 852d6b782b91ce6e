"""Weekly figures per support agent: replies, first replies and the ratings that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions.percentiles import exact_percentiles
from deskflow.operators import kpis as K
from deskflow.operators import text as TX
from deskflow.sources.tables import shared_dir


def replies_and_ratings(current: DataFrame, events: DataFrame, messages: DataFrame, agents: DataFrame) -> DataFrame:
    """Each agent reply, and each rating under the agent who replied last before it.

    One row each: ``agent, ticket_id, ts``, ``good`` (null for replies) and ``first_minutes``, the minutes from the ticket's
    creation, on its first agent reply only. Replies and ratings of a ticket are sorted together once; at equal times the rating comes first.
    """
    names = agents.select(C.agent_name("first_name", "last_name").alias("agent")).distinct()
    replies = (
        messages.filter((F.col("type") == "message") & (TX.message_kind() == "human"))
        .select("ticket_id", "ts", F.lit(1).alias("reply"), F.col("message_id").alias("id"), F.col("author").alias("agent"))
        .join(names, "agent", "left_semi")
    )
    good = F.coalesce(C.json_string("new_value") == "good", F.lit(False))
    ratings = events.filter(F.col("action") == "csat_rated").select(
        "ticket_id", F.col("created_at").alias("ts"), F.lit(0).alias("reply"), F.col("event_id").alias("id"), good.alias("good")
    )
    along = Window.partitionBy("ticket_id").orderBy("ts", "reply", "id")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    this, previous = F.struct("reply", "id"), F.lag(F.struct("reply", "id")).over(along)
    return (
        replies.unionByName(ratings, allowMissingColumns=True)
        .withColumn("copy", F.coalesce(this == previous, F.lit(False)))  # copies lie side by side
        .withColumn("n_replies", F.sum("reply").over(so_far))
        .withColumn("agent", F.last("agent", ignorenulls=True).over(so_far))
        .filter(~F.col("copy") & F.col("agent").isNotNull())
        .join(current.select("ticket_id", "created_at"), "ticket_id")
        .select(
            "agent", "ticket_id", "ts", "good",
            F.when((F.col("reply") == 1) & (F.col("n_replies") == 1), C.exact_minutes("created_at", "ts")).alias("first_minutes"),
        )
    )


def agent_week_kpis(current: DataFrame, events: DataFrame, messages: DataFrame, agents: DataFrame, tz: str) -> DataFrame:
    """Per agent and local week with a reply or a rating: replies, tickets, first replies with the exact p75 of their minutes, and ratings.

    Agents are told apart by name, as messages carry nothing else.
    """
    shared_dir(current.sparkSession)
    rows = replies_and_ratings(current, events, messages, agents).withColumn("wk", K.week_start("ts", tz))
    per_ticket = (  # an agent's replies are counted per ticket first, so that no task holds a week's ticket ids
        rows.groupBy("agent", "wk", "ticket_id")
        .agg(
            F.count_if(F.col("good").isNull()).alias("replies"),
            F.max("first_minutes").alias("first_minutes"),
            F.count("good").alias("csat_n"),
            F.count_if("good").alias("csat_good"),
        )
        .checkpoint()
    )
    totals = per_ticket.groupBy("agent", "wk").agg(
        F.sum("replies").alias("replies"),
        F.count_if(F.col("replies") > 0).alias("tickets"),
        F.count("first_minutes").alias("first_replies"),
        F.sum("csat_n").alias("csat_n"),
        F.try_divide(100.0 * F.sum("csat_good"), F.sum("csat_n")).alias("csat_pos"),
    )
    waits = per_ticket.groupBy("agent", "wk", "first_minutes").agg(F.count("*").alias("n"))
    p75 = exact_percentiles(waits, ["agent", "wk"], {"frt_p75": 0.75}, "first_minutes")
    return totals.join(p75, ["agent", "wk"], "left").select(
        "agent", "wk", "replies", "tickets", "first_replies", "frt_p75", "csat_n", "csat_pos"
    )
